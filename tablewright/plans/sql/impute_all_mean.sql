-- Numerical gaps filled with the mean (as double), categorical gaps with the mode.
WITH t AS (SELECT * REPLACE (
  CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS sepal_length_cm,
  CASE WHEN isnan(sepal_width_cm) THEN NULL ELSE sepal_width_cm END AS sepal_width_cm,
  CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS petal_length_cm,
  CASE WHEN isnan(petal_width_cm) THEN NULL ELSE petal_width_cm END AS petal_width_cm,
  CASE WHEN isnan(bloom_score) THEN NULL ELSE bloom_score END AS bloom_score,
  CASE WHEN isnan(calib_factor) THEN NULL ELSE calib_factor END AS calib_factor,
  CASE WHEN isnan(unnamed_16) THEN NULL ELSE unnamed_16 END AS unnamed_16) FROM specimens)
SELECT row_index,
  coalesce(CAST(id AS DOUBLE), (SELECT CAST(avg(id) AS DOUBLE) FROM t)) AS id,
  coalesce(CAST(sepal_length_cm AS DOUBLE), (SELECT CAST(avg(sepal_length_cm) AS DOUBLE) FROM t)) AS sepal_length_cm,
  coalesce(CAST(sepal_width_cm AS DOUBLE), (SELECT CAST(avg(sepal_width_cm) AS DOUBLE) FROM t)) AS sepal_width_cm,
  coalesce(CAST(petal_length_cm AS DOUBLE), (SELECT CAST(avg(petal_length_cm) AS DOUBLE) FROM t)) AS petal_length_cm,
  coalesce(CAST(petal_width_cm AS DOUBLE), (SELECT CAST(avg(petal_width_cm) AS DOUBLE) FROM t)) AS petal_width_cm,
  coalesce(species, (SELECT species FROM t WHERE species IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS species,
  coalesce(site, (SELECT site FROM t WHERE site IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS site,
  coalesce(collected_on, (SELECT collected_on FROM t WHERE collected_on IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS collected_on,
  coalesce(stem_height, (SELECT stem_height FROM t WHERE stem_height IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS stem_height,
  coalesce(CAST(stem_count AS DOUBLE), (SELECT CAST(avg(stem_count) AS DOUBLE) FROM t)) AS stem_count,
  coalesce(CAST(bloom_score AS DOUBLE), (SELECT CAST(avg(bloom_score) AS DOUBLE) FROM t)) AS bloom_score,
  coalesce(grade, (SELECT grade FROM t WHERE grade IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS grade,
  coalesce(verified, (SELECT verified FROM t WHERE verified IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS verified,
  coalesce(notes, (SELECT notes FROM t WHERE notes IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS notes,
  coalesce(CAST(flowering AS DOUBLE), (SELECT CAST(avg(flowering) AS DOUBLE) FROM t)) AS flowering,
  coalesce(CAST(calib_factor AS DOUBLE), (SELECT CAST(avg(calib_factor) AS DOUBLE) FROM t)) AS calib_factor,
  coalesce(CAST(unnamed_16 AS DOUBLE), (SELECT CAST(avg(unnamed_16) AS DOUBLE) FROM t)) AS unnamed_16
FROM t
