-- Site replaced by its flowering rate, no row left out.
WITH g AS (SELECT avg(flowering) AS g FROM specimens),
c AS (SELECT site, count(*) AS n, sum(flowering) AS s FROM specimens GROUP BY site)
SELECT s.row_index, CASE WHEN c.n > 1 THEN c.s / c.n ELSE g.g END AS site_encoded
FROM specimens s JOIN c ON s.site IS NOT DISTINCT FROM c.site, g
