-- Site numbers by first appearance written over ceil(log2(c + 1)) bits, site_0 highest.
WITH f AS (SELECT site AS v, min(row_index) AS first FROM specimens GROUP BY site),
c AS (SELECT v, CASE WHEN v IS NULL THEN (SELECT count(v) FROM f) + 1
                     ELSE row_number() OVER (ORDER BY v IS NULL, first) END AS code FROM f),
b AS (SELECT CAST(ceil(log2((SELECT count(*) FROM f) + 1)) AS BIGINT) AS bits)
SELECT s.row_index, 'site_' || j AS bit, CAST((c.code >> (bits - 1 - j)) & 1 AS INTEGER) AS value
FROM specimens s JOIN c ON s.site IS NOT DISTINCT FROM c.v, b, range(0, b.bits) t(j)
