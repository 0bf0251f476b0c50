SELECT row_index, CAST(trunc(petal_length_cm) AS INTEGER) AS petal_length_cm, CAST(stem_count AS DOUBLE) AS stem_count
FROM specimens
