SELECT severity, count(*) AS total_issues FROM log GROUP BY severity
ORDER BY CASE severity WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END
