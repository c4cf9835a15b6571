SELECT * FROM corrected WHERE prod_id NOT IN (SELECT prod_id FROM log2)
