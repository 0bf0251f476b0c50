-- Raw pairs of sepal length and petal length.
SELECT row_index, CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS x,
       CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS y
FROM specimens
