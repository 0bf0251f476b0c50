WITH v AS (SELECT row_index,
  CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS a,
  CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS b,
  CASE WHEN isnan(calib_factor) THEN NULL ELSE calib_factor END AS c FROM specimens),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(b) AS mb, stddev_pop(b) AS sb, avg(c) AS mc, stddev_pop(c) AS sc
      FROM v)
SELECT row_index, CASE WHEN sa = 0 THEN a * 0 ELSE (a - ma) / sa END AS sepal_length_cm,
       CASE WHEN sb = 0 THEN b * 0 ELSE (b - mb) / sb END AS petal_length_cm,
       CASE WHEN sc = 0 THEN c * 0 ELSE (c - mc) / sc END AS calib_factor
FROM v, s
