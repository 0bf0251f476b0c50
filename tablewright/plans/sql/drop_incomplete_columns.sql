-- Which data columns have no missing value.
WITH m AS (SELECT
  count(*) FILTER (WHERE id IS NULL) AS id,
  count(*) FILTER (WHERE sepal_length_cm IS NULL OR isnan(sepal_length_cm)) AS sepal_length_cm,
  count(*) FILTER (WHERE sepal_width_cm IS NULL OR isnan(sepal_width_cm)) AS sepal_width_cm,
  count(*) FILTER (WHERE petal_length_cm IS NULL OR isnan(petal_length_cm)) AS petal_length_cm,
  count(*) FILTER (WHERE petal_width_cm IS NULL OR isnan(petal_width_cm)) AS petal_width_cm,
  count(*) FILTER (WHERE species IS NULL) AS species, count(*) FILTER (WHERE site IS NULL) AS site,
  count(*) FILTER (WHERE collected_on IS NULL) AS collected_on, count(*) FILTER (WHERE stem_height IS NULL) AS stem_height,
  count(*) FILTER (WHERE stem_count IS NULL) AS stem_count,
  count(*) FILTER (WHERE bloom_score IS NULL OR isnan(bloom_score)) AS bloom_score,
  count(*) FILTER (WHERE grade IS NULL) AS grade, count(*) FILTER (WHERE verified IS NULL) AS verified,
  count(*) FILTER (WHERE notes IS NULL) AS notes, count(*) FILTER (WHERE flowering IS NULL) AS flowering,
  count(*) FILTER (WHERE calib_factor IS NULL OR isnan(calib_factor)) AS calib_factor,
  count(*) FILTER (WHERE unnamed_16 IS NULL OR isnan(unnamed_16)) AS unnamed_16 FROM specimens),
l AS (UNPIVOT m ON COLUMNS(*) INTO NAME column_name VALUE n_missing),
p AS (SELECT * FROM (VALUES ('id', 0), ('sepal_length_cm', 1), ('sepal_width_cm', 2), ('petal_length_cm', 3),
      ('petal_width_cm', 4), ('species', 5), ('site', 6), ('collected_on', 7), ('stem_height', 8), ('stem_count', 9),
      ('bloom_score', 10), ('grade', 11), ('verified', 12), ('notes', 13), ('flowering', 14), ('calib_factor', 15),
      ('unnamed_16', 16)) t(column_name, position))
SELECT column_name, CAST(position AS INTEGER) AS position, n_missing, n_missing = 0 AS kept FROM l JOIN p USING (column_name)
