-- Missing percentage per data column, highest first.
WITH long AS (
  SELECT column_name, v FROM (SELECT CAST(id AS VARCHAR) AS id,
      CASE WHEN NOT isnan(sepal_length_cm) THEN 'x' END AS sepal_length_cm,
      CASE WHEN NOT isnan(sepal_width_cm) THEN 'x' END AS sepal_width_cm,
      CASE WHEN NOT isnan(petal_length_cm) THEN 'x' END AS petal_length_cm,
      CASE WHEN NOT isnan(petal_width_cm) THEN 'x' END AS petal_width_cm,
      species, site, collected_on, stem_height, CAST(stem_count AS VARCHAR) AS stem_count,
      CASE WHEN NOT isnan(bloom_score) THEN 'x' END AS bloom_score, grade, CAST(verified AS VARCHAR) AS verified,
      notes, CAST(flowering AS VARCHAR) AS flowering, CASE WHEN NOT isnan(calib_factor) THEN 'x' END AS calib_factor,
      CASE WHEN NOT isnan(unnamed_16) THEN 'x' END AS unnamed_16 FROM specimens)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
      species, site, collected_on, stem_height, stem_count, bloom_score, grade, verified, notes, flowering,
      calib_factor, unnamed_16))),
p AS (SELECT * FROM (VALUES ('id', 0), ('sepal_length_cm', 1), ('sepal_width_cm', 2), ('petal_length_cm', 3),
      ('petal_width_cm', 4), ('species', 5), ('site', 6), ('collected_on', 7), ('stem_height', 8), ('stem_count', 9),
      ('bloom_score', 10), ('grade', 11), ('verified', 12), ('notes', 13), ('flowering', 14), ('calib_factor', 15),
      ('unnamed_16', 16)) t(column_name, position)),
m AS (SELECT column_name, round_even(100.0 * count(*) FILTER (WHERE v IS NULL) / count(*), 2) AS missing_pct
      FROM long GROUP BY column_name)
SELECT m.column_name, missing_pct, round_even(100 - missing_pct, 1) AS present_pct, false AS is_column_deleted,
       CAST(row_number() OVER (ORDER BY missing_pct DESC, position) AS INTEGER) AS rank
FROM m JOIN p USING (column_name)
