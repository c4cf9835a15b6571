SELECT prod_id, start_date, start_day FROM features WHERE start_date IS NOT NULL AND start_day > 1
