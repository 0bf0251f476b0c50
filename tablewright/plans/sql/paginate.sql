-- Page 3 of the kept rows, with positions in the whole table and totals.
WITH p AS (SELECT row_number() OVER (ORDER BY row_index) - 1 AS "index", * FROM specimens),
k AS (SELECT * FROM p WHERE species IN ('Florix-alba', 'Florix-rubra')
      AND petal_length_cm BETWEEN 1.0 AND 5.0 AND NOT isnan(petal_length_cm)),
r AS (SELECT *, row_number() OVER (ORDER BY "index") - 1 AS rk, count(*) OVER () AS n_rows FROM k)
SELECT "index", row_index, species, petal_length_cm, n_rows,
       greatest(1, CAST(ceil(n_rows / 10.0) AS BIGINT)) AS n_pages
FROM r WHERE rk BETWEEN 30 AND 39
