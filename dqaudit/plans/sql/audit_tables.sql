-- The delivered rows, their copies numbered, and the rows that remain without copies.
-- Text is compared ignoring case and accents through lower(strip_accents(...)).
raw AS (
    SELECT id_num, employee_id, name, branch_id, dob, phone_number, age, start_date,
           gender, group_sal, thp, email, last_update
    FROM employee_profile
),
marked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY lower(strip_accents(id_num)), lower(strip_accents(employee_id)), lower(strip_accents(name)),
                     lower(strip_accents(branch_id)), lower(strip_accents(dob)), lower(strip_accents(phone_number)), age,
                     lower(strip_accents(start_date)), lower(strip_accents(gender)), lower(strip_accents(group_sal)), thp,
                     lower(strip_accents(email)), lower(strip_accents(last_update))
        ORDER BY id_num, employee_id, name, branch_id, dob, phone_number, age, start_date, gender, group_sal, thp,
                 email, last_update) AS INTEGER) AS row_num
    FROM raw
),
stg AS (
    SELECT * EXCLUDE (row_num) FROM marked WHERE row_num = 1
)
