SELECT rule_id,
       count(*) FILTER (WHERE a.prod_id IS NOT NULL AND b.prod_id IS NULL) AS resolved,
       count(*) FILTER (WHERE a.prod_id IS NOT NULL AND b.prod_id IS NOT NULL) AS persisting,
       count(*) FILTER (WHERE a.prod_id IS NULL) AS introduced
FROM (SELECT DISTINCT prod_id, rule_id FROM log) AS a
FULL OUTER JOIN (SELECT DISTINCT prod_id, rule_id FROM log2) AS b USING (prod_id, rule_id)
GROUP BY rule_id ORDER BY rule_id
