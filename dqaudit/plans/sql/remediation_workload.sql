SELECT l.error_type, l.affected_field, l.severity,
       coalesce(trim(o.responsible_owner), 'Unassigned') AS responsible_owner, count(*) AS total_records
FROM log AS l LEFT JOIN rule_owner AS o ON l.rule_id = o.rule_id
GROUP BY ALL ORDER BY total_records DESC, error_type, affected_field, responsible_owner
