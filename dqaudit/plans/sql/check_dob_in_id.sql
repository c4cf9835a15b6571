SELECT id_num, dob, substr(id_num, 5, 8) AS dob_from_id FROM prod WHERE id_num IS NOT NULL AND dob IS NOT NULL AND substr(id_num, 5, 8) <> strftime(dob, '%Y%m%d')
