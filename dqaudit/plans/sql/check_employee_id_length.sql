SELECT employee_id, CAST(strlen(employee_id) AS INTEGER) AS len FROM prod WHERE employee_id IS NOT NULL AND strlen(employee_id) <> 18
