SELECT extract_month, CAST(sum(n) AS BIGINT) AS raw_rows, CAST(sum(n - 1) AS BIGINT) AS surplus_rows,
       CAST(sum(late) AS BIGINT) AS late_rows, CAST(sum(me) AS BIGINT) AS missing_email,
       CAST(sum(mb) AS BIGINT) AS missing_branch, CAST(sum(mp) AS BIGINT) AS missing_phone
FROM (
    SELECT extract_month, count(*) AS n,
           count(*) FILTER (WHERE strftime(loaded_at, '%Y-%m') > extract_month) AS late,
           count(*) FILTER (WHERE email IS NULL OR trim(email) = '') AS me,
           count(*) FILTER (WHERE branch_id IS NULL OR trim(branch_id) = '') AS mb,
           count(*) FILTER (WHERE phone_number IS NULL OR trim(phone_number) = '') AS mp
    FROM employee_profile
    GROUP BY extract_month, lower(strip_accents(id_num)), lower(strip_accents(employee_id)), lower(strip_accents(name)),
             lower(strip_accents(branch_id)), lower(strip_accents(dob)), lower(strip_accents(phone_number)), age,
             lower(strip_accents(start_date)), lower(strip_accents(gender)), lower(strip_accents(group_sal)), thp,
             lower(strip_accents(email)), lower(strip_accents(last_update)))
GROUP BY extract_month ORDER BY extract_month
