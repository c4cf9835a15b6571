SELECT phone_number, CAST(strlen(phone_number) AS INTEGER) AS digits FROM stg WHERE phone_number = ''
