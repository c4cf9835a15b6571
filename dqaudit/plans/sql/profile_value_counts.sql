SELECT min(gender) AS gender, count(gender) AS counts FROM stg
GROUP BY lower(strip_accents(gender)) ORDER BY counts DESC, gender NULLS FIRST
