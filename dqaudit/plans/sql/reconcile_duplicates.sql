SELECT k.key, coalesce(d.duplicated, 0) AS duplicated, coalesce(d.unlogged, 0) AS unlogged,
       coalesce(d.unlogged, 0) = 0 AS ok
FROM (VALUES ('id_num'), ('employee_id'), ('email')) AS k(key)
LEFT JOIN (
    SELECT key, count(*) AS duplicated, count(*) FILTER (WHERE NOT logged) AS unlogged FROM (
        SELECT 'id_num' AS key, id_count > 1 AS dup,
               prod_id IN (SELECT prod_id FROM log WHERE rule_id = 'VR001') AS logged FROM features
        UNION ALL SELECT 'employee_id', emp_id_count > 1,
               prod_id IN (SELECT prod_id FROM log WHERE rule_id = 'VR002') FROM features
        UNION ALL SELECT 'email', email_count > 1,
               prod_id IN (SELECT prod_id FROM log WHERE rule_id = 'VR013') FROM features)
    WHERE dup GROUP BY key) AS d USING (key)
