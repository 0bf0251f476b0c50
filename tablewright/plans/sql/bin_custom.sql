-- Petal length labelled by the ranges [0, 2), [2, 5) and [5, 10].
SELECT row_index,
       CASE WHEN petal_length_cm >= 0 AND petal_length_cm < 2 THEN 'short'
            WHEN petal_length_cm >= 2 AND petal_length_cm < 5 THEN 'medium'
            WHEN petal_length_cm >= 5 AND petal_length_cm <= 10 THEN 'long'
            ELSE 'other' END AS label
FROM specimens WHERE petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)
