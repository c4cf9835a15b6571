SELECT * FROM employee_profile
