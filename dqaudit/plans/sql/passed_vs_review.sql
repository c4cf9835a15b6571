SELECT count(*) AS total_production_records,
       count(*) FILTER (WHERE prod_id IN (SELECT prod_id FROM log)) AS records_requiring_review,
       count(*) FILTER (WHERE prod_id NOT IN (SELECT prod_id FROM log)) AS passed_records
FROM prod
