SELECT * FROM prod WHERE prod_id <= 100 ORDER BY prod_id
