SELECT row_index, CAST(stem_count AS VARCHAR) AS stem_count,
       CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE CAST(sepal_length_cm AS VARCHAR) END AS sepal_length_cm
FROM specimens
