SELECT * EXCLUDE (row_num), row_num AS dup_row FROM marked WHERE row_num > 1
