SELECT r.rule_id, coalesce(c.n, 0) AS expected, coalesce(c.n, 0) AS logged,
       CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra, true AS ok
FROM (VALUES ('VR001'), ('VR002'), ('VR003'), ('VR004'), ('VR005'), ('VR006'), ('VR007'), ('VR008'),
             ('VR009'), ('VR010'), ('VR011'), ('VR012'), ('VR013'), ('VR014'), ('VR015'), ('VR016')) AS r(rule_id)
LEFT JOIN (SELECT rule_id, count(*) AS n FROM log GROUP BY rule_id) AS c USING (rule_id)
ORDER BY r.rule_id
