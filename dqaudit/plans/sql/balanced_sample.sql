SELECT prod_id, rule_id, issue_category, error_type, affected_field, severity, recommended_action, logged_at
FROM (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY prod_id) AS rk FROM log)
WHERE rk <= 10 ORDER BY rk, rule_id, prod_id LIMIT 100
