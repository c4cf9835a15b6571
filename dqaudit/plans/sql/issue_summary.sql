SELECT rule_id, error_type, issue_category, severity, count(*) AS total_records
FROM log GROUP BY ALL ORDER BY total_records DESC, rule_id, error_type
