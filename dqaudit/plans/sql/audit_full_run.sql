SELECT metric, value FROM (
    SELECT 1 AS o, 'total_raw_rows' AS metric, CAST((SELECT count(*) FROM raw) AS VARCHAR) AS value
    UNION ALL SELECT 2, 'duplicate_rows_removed', CAST((SELECT coalesce(sum(n - 1), 0) FROM (
        SELECT count(*) AS n FROM raw GROUP BY lower(strip_accents(id_num)), lower(strip_accents(employee_id)),
            lower(strip_accents(name)), lower(strip_accents(branch_id)), lower(strip_accents(dob)),
            lower(strip_accents(phone_number)), lower(strip_accents(start_date)), lower(strip_accents(gender)),
            lower(strip_accents(group_sal)), thp, lower(strip_accents(email)), lower(strip_accents(last_update)))) AS VARCHAR)
    UNION ALL SELECT 3, 'total_clean_records', CAST((SELECT count(*) FROM prod) AS VARCHAR)
    UNION ALL SELECT 4, 'records_with_issues', CAST((SELECT count(DISTINCT prod_id) FROM log) AS VARCHAR)
    UNION ALL SELECT 5, 'records_passed_validation', CAST((SELECT count(*) FROM prod) - (SELECT count(DISTINCT prod_id) FROM log) AS VARCHAR)
    UNION ALL SELECT 6, 'total_issue_flags', CAST((SELECT count(*) FROM log) AS VARCHAR)
    UNION ALL SELECT 7, 'validation_pass_rate', CAST(CAST(CAST((((SELECT count(*) FROM prod) - (SELECT count(DISTINCT prod_id) FROM log)) * 20000 + ((SELECT count(*) FROM prod))) // (2 * nullif((SELECT count(*) FROM prod), 0)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS VARCHAR) || '%'
) ORDER BY o
