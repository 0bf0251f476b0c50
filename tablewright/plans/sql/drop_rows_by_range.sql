SELECT row_index, petal_length_cm FROM specimens
WHERE (petal_length_cm < 1.0 OR petal_length_cm > 5.0) AND NOT isnan(petal_length_cm)
