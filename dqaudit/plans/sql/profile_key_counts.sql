SELECT count(*) AS total_rows, count(DISTINCT lower(strip_accents(id_num))) AS unique_id,
       count(DISTINCT lower(strip_accents(employee_id))) AS unique_emp_id FROM raw
