SELECT row_index, sepal_length_cm, petal_width_cm FROM specimens
WHERE sepal_length_cm BETWEEN 5.0 AND 6.0 AND NOT isnan(sepal_length_cm)
  AND petal_width_cm BETWEEN 0.2 AND 1.5 AND NOT isnan(petal_width_cm)
