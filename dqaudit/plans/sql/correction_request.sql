SELECT l.prod_id, l.rule_id, l.issue_category, l.error_type, l.field AS affected_field,
       CASE l.field WHEN 'id_num' THEN p.id_num WHEN 'employee_id' THEN p.employee_id WHEN 'name' THEN p.name
           WHEN 'branch_id' THEN p.branch_id WHEN 'dob' THEN strftime(p.dob, '%Y-%m-%d')
           WHEN 'phone_number' THEN p.phone_number WHEN 'age' THEN CAST(p.age AS VARCHAR)
           WHEN 'start_date' THEN strftime(p.start_date, '%Y-%m-%d') WHEN 'gender' THEN p.gender
           WHEN 'group_sal' THEN p.group_sal WHEN 'thp' THEN CAST(p.thp AS VARCHAR) WHEN 'email' THEN p.email
           WHEN 'last_update' THEN p.last_update END AS current_value,
       CAST(NULL AS VARCHAR) AS corrected_value, coalesce(trim(o.responsible_owner), 'Unassigned') AS responsible_owner,
       'Pending' AS review_status, CAST(NULL AS VARCHAR) AS notes
FROM (SELECT *, trim(unnest(string_split(affected_field, ','))) AS field FROM log) AS l
JOIN prod AS p ON l.prod_id = p.prod_id
LEFT JOIN rule_owner AS o ON l.rule_id = o.rule_id
