-- Per column: what a working copy without a column and a species, with corrected labels and filled gaps, changes.
WITH kept AS (SELECT * FROM specimens WHERE species IS NULL OR species <> 'Florix-nana'),
w AS (SELECT quantile_cont(sepal_width_cm, 0.5) FILTER (NOT isnan(sepal_width_cm)) AS median FROM kept),
t AS (SELECT (SELECT count(*) FROM specimens) - count(*) AS gone,
             count(*) FILTER (species IN ('florix-alba', 'FLORIX-RUBRA', 'Florix-Rubra')) AS spelled,
             count(*) FILTER ((sepal_width_cm IS NULL OR isnan(sepal_width_cm)) AND (SELECT median FROM w) IS NOT NULL) AS filled FROM kept)
SELECT column_name, column_name = 'unnamed_16' AS is_column_deleted, gone AS n_rows_deleted,
       CASE column_name WHEN 'unnamed_16' THEN NULL WHEN 'species' THEN spelled WHEN 'sepal_width_cm' THEN filled ELSE 0 END AS n_changed,
       CASE column_name WHEN 'unnamed_16' THEN NULL WHEN 'sepal_width_cm' THEN filled ELSE 0 END AS n_filled
FROM (DESCRIBE specimens), t WHERE column_name <> 'row_index'
