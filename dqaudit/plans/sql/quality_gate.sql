SELECT pass_rate, CAST(99.00 AS DECIMAL(5, 2)) AS threshold, coalesce(pass_rate >= 99.00, false) AS ok
FROM (SELECT CAST(CAST(((count(*) - count(*) FILTER (WHERE prod_id IN (SELECT prod_id FROM log2))) * 20000 + (count(*))) // (2 * nullif(count(*), 0)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS pass_rate
      FROM corrected)
