SELECT p.*, CASE WHEN p.prod_id IN (SELECT prod_id FROM log) THEN 'REVIEW' ELSE 'PASSED' END AS status
FROM prod p
