SELECT
    CAST(sum(CASE WHEN name IS NULL OR trim(name) = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_name,
    CAST(sum(CASE WHEN branch_id IS NULL OR trim(branch_id) = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_branch,
    CAST(sum(CASE WHEN dob IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_dob,
    CAST(sum(CASE WHEN phone_number IS NULL OR trim(phone_number) = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_phone,
    CAST(sum(CASE WHEN start_date IS NULL OR trim(start_date) = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_sdate,
    CAST(sum(CASE WHEN gender IS NULL OR trim(gender) = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_gender,
    CAST(sum(CASE WHEN group_sal IS NULL OR trim(group_sal) = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_group,
    CAST(sum(CASE WHEN thp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_thp,
    CAST(sum(CASE WHEN email IS NULL OR trim(email) = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_email
FROM raw
