SELECT 'branch_id' AS column_name, min(branch_id) AS value FROM raw GROUP BY lower(strip_accents(branch_id))
UNION ALL SELECT 'gender', min(gender) FROM raw GROUP BY lower(strip_accents(gender))
UNION ALL SELECT 'group_sal', min(group_sal) FROM raw GROUP BY lower(strip_accents(group_sal))
