-- Point counts on the two offset lattices of a hexagonal grid 100 cells wide.
WITH p AS (SELECT sepal_length_cm AS x, petal_length_cm AS y FROM specimens
           WHERE sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm)
             AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)),
r AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p),
w AS (SELECT CASE WHEN x0 = x1 THEN x0 - CASE WHEN x0 = 0 THEN 0.1 ELSE 0.1 * abs(x0) END ELSE x0 END AS x0,
             CASE WHEN x0 = x1 THEN x1 + CASE WHEN x1 = 0 THEN 0.1 ELSE 0.1 * abs(x1) END ELSE x1 END AS x1,
             CASE WHEN y0 = y1 THEN y0 - CASE WHEN y0 = 0 THEN 0.1 ELSE 0.1 * abs(y0) END ELSE y0 END AS y0,
             CASE WHEN y0 = y1 THEN y1 + CASE WHEN y1 = 0 THEN 0.1 ELSE 0.1 * abs(y1) END ELSE y1 END AS y1 FROM r),
b AS (SELECT x0 - 1e-9 * (x1 - x0) AS xmin, x1 + 1e-9 * (x1 - x0) AS xmax, y0 AS ymin, y1 AS ymax FROM w),
uw AS (SELECT (x - xmin) / ((xmax - xmin) / 100) AS u, (y - ymin) / ((ymax - ymin) / 57) AS v FROM p, b),
d AS (SELECT u, v, round_even(u, 0) AS ru, round_even(v, 0) AS rv, floor(u) AS fu, floor(v) AS fv FROM uw),
c AS (SELECT CASE WHEN (u - ru) * (u - ru) + 3 * (v - rv) * (v - rv)
                       < (u - fu - 0.5) * (u - fu - 0.5) + 3 * (v - fv - 0.5) * (v - fv - 0.5)
                  THEN 1 ELSE 2 END AS lattice, ru, rv, fu, fv FROM d)
SELECT CAST(lattice AS INTEGER) AS lattice, CAST(CASE WHEN lattice = 1 THEN ru ELSE fu END AS BIGINT) AS cx,
       CAST(CASE WHEN lattice = 1 THEN rv ELSE fv END AS BIGINT) AS cy, count(*) AS count
FROM c GROUP BY ALL
