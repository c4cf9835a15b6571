SELECT thp, group_sal, supposed_thp FROM features WHERE group_sal IS NOT NULL AND thp IS NOT NULL AND group_sal <> supposed_thp
