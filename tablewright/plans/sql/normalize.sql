WITH v AS (SELECT row_index,
  CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS a,
  CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS b,
  CASE WHEN isnan(calib_factor) THEN NULL ELSE calib_factor END AS c FROM specimens),
s AS (SELECT min(a) AS la, max(a) AS ha, min(b) AS lb, max(b) AS hb, min(c) AS lc, max(c) AS hc FROM v)
SELECT row_index, CASE WHEN ha = la THEN a * 0 ELSE (a - la) / (ha - la) END AS sepal_length_cm,
       CASE WHEN hb = lb THEN b * 0 ELSE (b - lb) / (hb - lb) END AS petal_length_cm,
       CASE WHEN hc = lc THEN c * 0 ELSE (c - lc) / (hc - lc) END AS calib_factor
FROM v, s
