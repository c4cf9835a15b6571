SELECT
    (SELECT min(dob) FROM raw WHERE lower(strip_accents(dob)) = (SELECT min(lower(strip_accents(dob))) FROM raw)) AS min_dob,
    (SELECT min(dob) FROM raw WHERE lower(strip_accents(dob)) = (SELECT max(lower(strip_accents(dob))) FROM raw)) AS max_dob,
    (SELECT min(start_date) FROM raw
     WHERE lower(strip_accents(start_date)) = (SELECT min(lower(strip_accents(start_date))) FROM raw)) AS min_sdate,
    (SELECT min(start_date) FROM raw
     WHERE lower(strip_accents(start_date)) = (SELECT max(lower(strip_accents(start_date))) FROM raw)) AS max_sdate,
    (SELECT min(thp) FROM raw) AS min_thp,
    (SELECT max(thp) FROM raw) AS max_thp
