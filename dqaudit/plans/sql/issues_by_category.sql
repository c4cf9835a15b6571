SELECT issue_category, count(*) AS total_issues FROM log GROUP BY 1 ORDER BY 2 DESC, 1
