SELECT "check", violations, violations = 0 AS ok FROM (
    SELECT 'null_rule_id' AS "check", count(*) FILTER (WHERE rule_id IS NULL) AS violations FROM log
    UNION ALL SELECT 'null_prod_id', count(*) FILTER (WHERE prod_id IS NULL) FROM log
    UNION ALL SELECT 'null_issue_category', count(*) FILTER (WHERE issue_category IS NULL) FROM log
    UNION ALL SELECT 'null_error_type', count(*) FILTER (WHERE error_type IS NULL) FROM log
    UNION ALL SELECT 'unknown_rule_id', count(*) FILTER (WHERE rule_id NOT IN ('VR001', 'VR002', 'VR003', 'VR004',
        'VR005', 'VR006', 'VR007', 'VR008', 'VR009', 'VR010', 'VR011', 'VR012', 'VR013', 'VR014', 'VR015', 'VR016')) FROM log
    UNION ALL SELECT 'unknown_prod_id', count(*) FILTER (WHERE prod_id NOT IN (SELECT prod_id FROM prod)) FROM log)
