-- Sepal length against row position.
SELECT row_number() OVER (ORDER BY row_index) - 1 AS position,
       CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS value
FROM specimens
