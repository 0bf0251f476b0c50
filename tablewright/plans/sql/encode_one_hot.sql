-- Species indicators numbered by first appearance; missing is the last category.
WITH f AS (SELECT species AS v, min(row_index) AS first FROM specimens GROUP BY species),
c AS (SELECT v, CASE WHEN v IS NULL THEN (SELECT count(v) FROM f) + 1
                     ELSE row_number() OVER (ORDER BY v IS NULL, first) END AS code FROM f),
k AS (SELECT count(*) AS k FROM f)
SELECT s.row_index, 'Species_' || i AS indicator, CAST(c.code = i AS INTEGER) AS value
FROM specimens s JOIN c ON s.species IS NOT DISTINCT FROM c.v, k, range(1, k.k + 1) t(i)
