SELECT prod_id,
       count(*) FILTER (WHERE severity = 'HIGH') AS high_flags,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS medium_flags,
       count(*) FILTER (WHERE severity = 'LOW') AS low_flags
FROM log GROUP BY prod_id
ORDER BY high_flags DESC, medium_flags DESC, low_flags DESC, prod_id LIMIT 100
