-- Summary statistics of every numerical column, exact interpolated quartiles.
WITH long AS (
  UNPIVOT (SELECT CAST(id AS DOUBLE) AS id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
                  CAST(stem_count AS DOUBLE) AS stem_count, bloom_score, CAST(flowering AS DOUBLE) AS flowering,
                  calib_factor, unnamed_16 FROM specimens)
  ON COLUMNS(*) INTO NAME column_name VALUE x),
v AS (SELECT column_name, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM long)
SELECT c.column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max,
       CASE WHEN c.column_name IN ('id', 'stem_count', 'flowering') THEN 'bigint' ELSE 'double' END AS data_type
FROM (SELECT unnest(['id', 'sepal_length_cm', 'sepal_width_cm', 'petal_length_cm', 'petal_width_cm', 'stem_count',
                     'bloom_score', 'flowering', 'calib_factor', 'unnamed_16']) AS column_name) c
LEFT JOIN v ON v.column_name = c.column_name GROUP BY c.column_name
