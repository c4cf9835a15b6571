SELECT thp FROM stg WHERE thp < 8000000 OR thp > 12000000
