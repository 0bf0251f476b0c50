-- The last page of ten rows, with positions and totals.
WITH p AS (SELECT row_number() OVER (ORDER BY row_index) - 1 AS "index", count(*) OVER () AS n_rows, * FROM specimens)
SELECT "index", row_index, species, petal_length_cm, n_rows, CAST(ceil(n_rows / 10.0) AS BIGINT) AS n_pages
FROM p WHERE "index" >= 10 * (CAST(ceil(n_rows / 10.0) AS BIGINT) - 1)
