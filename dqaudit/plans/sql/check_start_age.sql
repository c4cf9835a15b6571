SELECT prod_id, dob, start_date, age_start FROM features WHERE dob IS NOT NULL AND start_date IS NOT NULL AND (age_start < 18 OR age_start > 45)
