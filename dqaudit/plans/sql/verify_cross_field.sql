SELECT prod_id, id_num, dob, substr(id_num, 5, 8) AS dob_from_id, strftime(dob, '%Y%m%d') AS dob_from_column,
       prod_id IN (SELECT prod_id FROM log WHERE rule_id = 'VR005') AS ok
FROM prod WHERE id_num IS NOT NULL AND dob IS NOT NULL AND substr(id_num, 5, 8) <> strftime(dob, '%Y%m%d')
