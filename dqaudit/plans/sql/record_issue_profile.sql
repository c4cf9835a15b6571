SELECT prod_id, list_sort(list_distinct(list(rule_id))) AS rule_ids, CAST(count(*) AS INTEGER) AS flags,
       CASE WHEN bool_or(severity = 'HIGH') THEN 'HIGH' WHEN bool_or(severity = 'MEDIUM') THEN 'MEDIUM' ELSE 'LOW' END AS worst_severity
FROM log GROUP BY prod_id
