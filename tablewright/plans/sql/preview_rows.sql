-- All rows if at most 50, else the first and last five, with the row count.
WITH p AS (SELECT row_number() OVER (ORDER BY row_index) - 1 AS position, row_index,
                  count(*) OVER () AS n_rows FROM specimens)
SELECT position, row_index, n_rows FROM p WHERE n_rows <= 50 OR position < 5 OR position >= n_rows - 5
