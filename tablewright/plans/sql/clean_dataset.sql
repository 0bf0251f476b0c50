-- Labels corrected, stem heights parsed, impossible petals dropped, then every gap filled with the median or mode.
WITH t AS (SELECT * REPLACE (
  CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS sepal_length_cm,
  CASE WHEN isnan(sepal_width_cm) THEN NULL ELSE sepal_width_cm END AS sepal_width_cm,
  CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS petal_length_cm,
  CASE WHEN isnan(petal_width_cm) THEN NULL ELSE petal_width_cm END AS petal_width_cm,
  CASE WHEN isnan(bloom_score) THEN NULL ELSE bloom_score END AS bloom_score,
  CASE species WHEN 'florix-alba' THEN 'Florix-alba' WHEN 'FLORIX-RUBRA' THEN 'Florix-rubra'
               WHEN 'Florix-Rubra' THEN 'Florix-rubra' ELSE species END AS species,
  CASE WHEN regexp_full_match(trim(stem_height, E' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(stem_height, E' \t') AS DOUBLE) END AS stem_height)
  FROM specimens WHERE petal_length_cm IS NULL OR petal_length_cm NOT IN (0, -1, 99.9, 450))
SELECT row_index,
  coalesce(CAST(id AS DOUBLE), (SELECT CAST(quantile_cont(id, 0.5) AS DOUBLE) FROM t)) AS id,
  coalesce(CAST(sepal_length_cm AS DOUBLE), (SELECT CAST(quantile_cont(sepal_length_cm, 0.5) AS DOUBLE) FROM t)) AS sepal_length_cm,
  coalesce(CAST(sepal_width_cm AS DOUBLE), (SELECT CAST(quantile_cont(sepal_width_cm, 0.5) AS DOUBLE) FROM t)) AS sepal_width_cm,
  coalesce(CAST(petal_length_cm AS DOUBLE), (SELECT CAST(quantile_cont(petal_length_cm, 0.5) AS DOUBLE) FROM t)) AS petal_length_cm,
  coalesce(CAST(petal_width_cm AS DOUBLE), (SELECT CAST(quantile_cont(petal_width_cm, 0.5) AS DOUBLE) FROM t)) AS petal_width_cm,
  coalesce(species, (SELECT species FROM t WHERE species IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS species,
  coalesce(site, (SELECT site FROM t WHERE site IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS site,
  coalesce(collected_on, (SELECT collected_on FROM t WHERE collected_on IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS collected_on,
  coalesce(stem_height, (SELECT quantile_cont(stem_height, 0.5) FROM t)) AS stem_height,
  coalesce(CAST(stem_count AS DOUBLE), (SELECT CAST(quantile_cont(stem_count, 0.5) AS DOUBLE) FROM t)) AS stem_count,
  coalesce(CAST(bloom_score AS DOUBLE), (SELECT CAST(quantile_cont(bloom_score, 0.5) AS DOUBLE) FROM t)) AS bloom_score,
  coalesce(grade, (SELECT grade FROM t WHERE grade IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS grade,
  coalesce(verified, (SELECT verified FROM t WHERE verified IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS verified,
  coalesce(notes, (SELECT notes FROM t WHERE notes IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS notes,
  coalesce(CAST(flowering AS DOUBLE), (SELECT CAST(quantile_cont(flowering, 0.5) AS DOUBLE) FROM t)) AS flowering
FROM t
