WITH t AS (
  SELECT * EXCLUDE (row_index) REPLACE (CASE WHEN NOT isnan(sepal_width_cm) THEN sepal_width_cm END AS sepal_width_cm) FROM specimens),
names AS (SELECT column_name, row_number() OVER (ORDER BY column_index) - 1 AS column_no
          FROM duckdb_columns() WHERE table_name = 'specimens' AND column_name <> 'row_index'),
gaps AS (SELECT column_name, n_missing FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM t) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)),
numbers AS (
  SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS least, max(x) AS greatest
  FROM (UNPIVOT (SELECT id::double AS id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, stem_count::double AS stem_count,
                        bloom_score, flowering::double AS flowering, calib_factor, unnamed_16 FROM t)
        ON COLUMNS(*) INTO NAME column_name VALUE x) GROUP BY column_name)
SELECT column_no::int AS column_no, column_name, (SELECT count(*) FROM t) AS n_rows, n_missing,
       round_even(100.0 * n_missing / (SELECT count(*) FROM t), 2)::double AS missing_pct, mean, std, least, greatest
FROM names JOIN gaps USING (column_name) LEFT JOIN numbers USING (column_name)
