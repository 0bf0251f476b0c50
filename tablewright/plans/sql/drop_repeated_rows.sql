WITH nan_free AS (
  SELECT * REPLACE (CASE WHEN NOT isnan(sepal_width_cm) THEN sepal_width_cm END AS sepal_width_cm) FROM specimens)
SELECT min(row_index) AS row_index, count(*) AS n_rows
FROM nan_free
GROUP BY id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species, site, collected_on, stem_height,
         stem_count, bloom_score, grade, verified, notes, flowering, calib_factor, unnamed_16
