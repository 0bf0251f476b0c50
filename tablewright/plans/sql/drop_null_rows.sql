SELECT row_index, sepal_width_cm FROM specimens WHERE sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm)
