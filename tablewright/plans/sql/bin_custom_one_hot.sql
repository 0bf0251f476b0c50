-- Labels of petal length as indicators for the labels that occur.
WITH l AS (SELECT row_index,
       CASE WHEN petal_length_cm >= 0 AND petal_length_cm < 2 THEN 'short'
            WHEN petal_length_cm >= 2 AND petal_length_cm < 5 THEN 'medium'
            WHEN petal_length_cm >= 5 AND petal_length_cm <= 10 THEN 'long'
            ELSE 'other' END AS label
       FROM specimens WHERE petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)),
o AS (SELECT DISTINCT label AS name FROM l)
SELECT row_index, 'petal_' || name AS indicator, CAST(label = name AS INTEGER) AS value FROM l, o
