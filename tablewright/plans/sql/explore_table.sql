-- Filter, sort by petal length descending, slice [0, 200), then the display preview.
WITH k AS (SELECT row_index, species, petal_length_cm, sepal_length_cm FROM specimens
           WHERE species IN ('Florix-alba', 'Florix-lutea') AND sepal_length_cm BETWEEN 4.5 AND 6.5
           AND NOT isnan(sepal_length_cm)),
s AS (SELECT row_number() OVER (ORDER BY CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END
             DESC NULLS LAST, row_index) - 1 AS position, * FROM k),
c AS (SELECT *, count(*) OVER () AS n_rows FROM s WHERE position < 200)
SELECT position, row_index, species, petal_length_cm, sepal_length_cm, n_rows FROM c
WHERE n_rows <= 50 OR position < 5 OR position >= n_rows - 5
