SELECT prod_id, thp, group_sal, supposed_thp AS expected_group_sal,
       prod_id IN (SELECT prod_id FROM log WHERE rule_id IN ('VR010', 'VR011', 'VR012')) AS ok
FROM features WHERE thp IS NOT NULL AND group_sal IS NOT NULL AND group_sal <> supposed_thp
