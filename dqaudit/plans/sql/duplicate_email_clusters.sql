SELECT min(email) AS email, count(*) AS records, count(DISTINCT branch_id) AS branches,
       min(prod_id) AS first_prod_id, max(prod_id) AS last_prod_id
FROM prod WHERE email IS NOT NULL GROUP BY lower(strip_accents(email)) HAVING count(*) > 1
ORDER BY records DESC, email
