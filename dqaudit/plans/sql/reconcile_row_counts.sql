SELECT raw_rows, raw_rows - groups AS removed_rows, production_rows, production_rows = groups AS ok
FROM (SELECT (SELECT count(*) FROM raw) AS raw_rows, (SELECT count(*) FROM marked WHERE row_num = 1) AS groups,
             (SELECT count(*) FROM prod) AS production_rows)
