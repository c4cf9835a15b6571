SELECT "column", unexpected, nulls, unexpected = 0 AS ok FROM (
    SELECT 'gender' AS "column", count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')) AS unexpected,
           count(*) FILTER (WHERE gender IS NULL) AS nulls FROM prod
    UNION ALL SELECT 'group_sal', count(*) FILTER (WHERE group_sal IS NOT NULL AND group_sal NOT IN ('1', '2', '3', '4')),
           count(*) FILTER (WHERE group_sal IS NULL) FROM prod
    UNION ALL SELECT 'branch_id', count(*) FILTER (WHERE branch_id IS NOT NULL AND NOT regexp_matches(branch_id, '^[0-9]{2}$')),
           count(*) FILTER (WHERE branch_id IS NULL) FROM prod
    UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NOT NULL AND (email = '' OR email <> trim(email))),
           count(*) FILTER (WHERE email IS NULL) FROM prod)
