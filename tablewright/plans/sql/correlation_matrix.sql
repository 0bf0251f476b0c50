-- Pearson correlation of every ordered pair of numerical columns, pairwise complete.
WITH v AS (SELECT CAST(id AS DOUBLE) AS id,
  CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS sepal_length_cm,
  CASE WHEN isnan(sepal_width_cm) THEN NULL ELSE sepal_width_cm END AS sepal_width_cm,
  CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS petal_length_cm,
  CASE WHEN isnan(petal_width_cm) THEN NULL ELSE petal_width_cm END AS petal_width_cm,
  CAST(stem_count AS DOUBLE) AS stem_count,
  CASE WHEN isnan(bloom_score) THEN NULL ELSE bloom_score END AS bloom_score,
  CAST(flowering AS DOUBLE) AS flowering,
  CASE WHEN isnan(calib_factor) THEN NULL ELSE calib_factor END AS calib_factor,
  CASE WHEN isnan(unnamed_16) THEN NULL ELSE unnamed_16 END AS unnamed_16 FROM specimens),
long AS (SELECT rn, name, x FROM (SELECT row_number() OVER () AS rn, * FROM v)
         UNPIVOT (x FOR name IN (id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, stem_count,
                                 bloom_score, flowering, calib_factor, unnamed_16))),
names AS (SELECT unnest(['id', 'sepal_length_cm', 'sepal_width_cm', 'petal_length_cm', 'petal_width_cm',
                         'stem_count', 'bloom_score', 'flowering', 'calib_factor', 'unnamed_16']) AS name),
pairs AS (SELECT a.name AS column_a, b.name AS column_b, regr_count(y.x, a1.x) AS n, regr_sxx(y.x, a1.x) AS sxx,
                 regr_syy(y.x, a1.x) AS syy, regr_sxy(y.x, a1.x) AS sxy
          FROM names a CROSS JOIN names b
          LEFT JOIN long a1 ON a1.name = a.name
          LEFT JOIN long y ON y.name = b.name AND y.rn = a1.rn
          GROUP BY ALL)
SELECT column_a, column_b,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
            THEN round_even(least(1.0, greatest(-1.0, sxy / sqrt(sxx * syy))), 2) END AS r, true AS included
FROM pairs
