SELECT * FROM marked
