SELECT * FROM (
    SELECT 'id_num' AS key_column, min(id_num) AS key_value, count(*) AS total FROM stg WHERE id_num IS NOT NULL
    GROUP BY lower(strip_accents(id_num)) HAVING count(*) > 1
    UNION ALL
    SELECT 'employee_id', min(employee_id), count(*) FROM stg WHERE employee_id IS NOT NULL
    GROUP BY lower(strip_accents(employee_id)) HAVING count(*) > 1)
ORDER BY total DESC, key_value, key_column
