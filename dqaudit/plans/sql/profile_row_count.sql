SELECT count(*) AS production_total_rows FROM prod
