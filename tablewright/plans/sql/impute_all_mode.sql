-- Every column's gaps filled with its most frequent value, ties to the smallest.
WITH t AS (SELECT * REPLACE (
  CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS sepal_length_cm,
  CASE WHEN isnan(sepal_width_cm) THEN NULL ELSE sepal_width_cm END AS sepal_width_cm,
  CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS petal_length_cm,
  CASE WHEN isnan(petal_width_cm) THEN NULL ELSE petal_width_cm END AS petal_width_cm,
  CASE WHEN isnan(bloom_score) THEN NULL ELSE bloom_score END AS bloom_score,
  CASE WHEN isnan(calib_factor) THEN NULL ELSE calib_factor END AS calib_factor,
  CASE WHEN isnan(unnamed_16) THEN NULL ELSE unnamed_16 END AS unnamed_16) FROM specimens)
SELECT row_index,
  coalesce(id, (SELECT id FROM t WHERE id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS id,
  coalesce(sepal_length_cm, (SELECT sepal_length_cm FROM t WHERE sepal_length_cm IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS sepal_length_cm,
  coalesce(sepal_width_cm, (SELECT sepal_width_cm FROM t WHERE sepal_width_cm IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS sepal_width_cm,
  coalesce(petal_length_cm, (SELECT petal_length_cm FROM t WHERE petal_length_cm IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS petal_length_cm,
  coalesce(petal_width_cm, (SELECT petal_width_cm FROM t WHERE petal_width_cm IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS petal_width_cm,
  coalesce(species, (SELECT species FROM t WHERE species IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS species,
  coalesce(site, (SELECT site FROM t WHERE site IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS site,
  coalesce(collected_on, (SELECT collected_on FROM t WHERE collected_on IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS collected_on,
  coalesce(stem_height, (SELECT stem_height FROM t WHERE stem_height IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS stem_height,
  coalesce(stem_count, (SELECT stem_count FROM t WHERE stem_count IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS stem_count,
  coalesce(bloom_score, (SELECT bloom_score FROM t WHERE bloom_score IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS bloom_score,
  coalesce(grade, (SELECT grade FROM t WHERE grade IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS grade,
  coalesce(verified, (SELECT verified FROM t WHERE verified IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS verified,
  coalesce(notes, (SELECT notes FROM t WHERE notes IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS notes,
  coalesce(flowering, (SELECT flowering FROM t WHERE flowering IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS flowering,
  coalesce(calib_factor, (SELECT calib_factor FROM t WHERE calib_factor IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS calib_factor,
  coalesce(unnamed_16, (SELECT unnamed_16 FROM t WHERE unnamed_16 IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS unnamed_16
FROM t
