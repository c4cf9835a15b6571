SELECT branch_id, count(*) AS records,
       count(*) FILTER (WHERE prod_id IN (SELECT prod_id FROM log)) AS records_with_issues,
       CAST(CAST(((count(*) - count(*) FILTER (WHERE prod_id IN (SELECT prod_id FROM log))) * 20000 + (count(*))) // (2 * nullif(count(*), 0)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS pass_rate
FROM prod GROUP BY branch_id ORDER BY pass_rate, branch_id NULLS FIRST
