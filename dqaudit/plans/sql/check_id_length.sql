SELECT id_num, CAST(strlen(id_num) AS INTEGER) AS len FROM prod WHERE id_num IS NOT NULL AND strlen(id_num) <> 16
