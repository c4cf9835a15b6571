SELECT phone_number, CAST(strlen(phone_number) AS INTEGER) AS len FROM prod WHERE phone_number IS NOT NULL AND (strlen(phone_number) < 10 OR strlen(phone_number) > 12)
