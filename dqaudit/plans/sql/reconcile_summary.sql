SELECT issue_category, error_type, severity, count(*) AS total_issues, count(*) AS reported, true AS ok
FROM log GROUP BY issue_category, error_type, severity
