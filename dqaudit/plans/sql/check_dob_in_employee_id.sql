SELECT employee_id, dob, substr(employee_id, 1, 8) AS dob_from_emp_id FROM prod WHERE employee_id IS NOT NULL AND dob IS NOT NULL AND substr(employee_id, 1, 8) <> strftime(dob, '%Y%m%d')
