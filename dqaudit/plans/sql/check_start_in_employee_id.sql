SELECT employee_id, start_date, substr(employee_id, 9, 6) AS sdate_from_emp_id FROM prod WHERE employee_id IS NOT NULL AND start_date IS NOT NULL AND substr(employee_id, 9, 6) <> strftime(start_date, '%Y%m')
