-- Missing cells over all cells of the data columns.
WITH m AS (SELECT
  count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE sepal_length_cm IS NULL OR isnan(sepal_length_cm))
  + count(*) FILTER (WHERE sepal_width_cm IS NULL OR isnan(sepal_width_cm))
  + count(*) FILTER (WHERE petal_length_cm IS NULL OR isnan(petal_length_cm))
  + count(*) FILTER (WHERE petal_width_cm IS NULL OR isnan(petal_width_cm))
  + count(*) FILTER (WHERE species IS NULL) + count(*) FILTER (WHERE site IS NULL)
  + count(*) FILTER (WHERE collected_on IS NULL) + count(*) FILTER (WHERE stem_height IS NULL)
  + count(*) FILTER (WHERE stem_count IS NULL) + count(*) FILTER (WHERE bloom_score IS NULL OR isnan(bloom_score))
  + count(*) FILTER (WHERE grade IS NULL) + count(*) FILTER (WHERE verified IS NULL)
  + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE flowering IS NULL)
  + count(*) FILTER (WHERE calib_factor IS NULL OR isnan(calib_factor))
  + count(*) FILTER (WHERE unnamed_16 IS NULL OR isnan(unnamed_16)) AS missing,
  count(*) * 17 AS cells FROM specimens)
SELECT 'All Columns' AS column_name, round_even(100.0 * missing / cells, 1) AS missing_pct,
       round_even(100 - round_even(100.0 * missing / cells, 1), 1) AS present_pct
FROM m
