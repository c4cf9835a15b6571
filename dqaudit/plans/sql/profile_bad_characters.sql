SELECT name FROM stg WHERE regexp_matches(name, '[^a-zA-Z ]')
