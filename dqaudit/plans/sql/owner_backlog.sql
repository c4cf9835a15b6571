SELECT responsible_owner, CAST(coalesce(f.flags, 0) AS BIGINT) AS flags,
       CAST(coalesce(a.corrected, 0) AS BIGINT) AS corrected, CAST(coalesce(a.confirmed, 0) AS BIGINT) AS confirmed,
       CAST(coalesce(a.rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(a.pending, 0) AS BIGINT) AS pending,
       CAST(coalesce(a.other_status, 0) AS BIGINT) AS other_status
FROM (SELECT coalesce(trim(o.responsible_owner), 'Unassigned') AS responsible_owner, count(*) AS flags
      FROM log AS l LEFT JOIN rule_owner AS o ON l.rule_id = o.rule_id GROUP BY 1) AS f
FULL OUTER JOIN (
      SELECT coalesce(trim(o.responsible_owner), 'Unassigned') AS responsible_owner,
             count(*) FILTER (WHERE lower(trim(r.review_status)) = 'corrected') AS corrected,
             count(*) FILTER (WHERE lower(trim(r.review_status)) = 'confirmed') AS confirmed,
             count(*) FILTER (WHERE lower(trim(r.review_status)) = 'rejected') AS rejected,
             count(*) FILTER (WHERE lower(trim(r.review_status)) = 'pending') AS pending,
             count(*) FILTER (WHERE r.review_status IS NULL
                 OR lower(trim(r.review_status)) NOT IN ('corrected', 'confirmed', 'rejected', 'pending')) AS other_status
      FROM correction_response AS r LEFT JOIN rule_owner AS o ON upper(trim(r.rule_id)) = o.rule_id GROUP BY 1) AS a
USING (responsible_owner)
ORDER BY responsible_owner
