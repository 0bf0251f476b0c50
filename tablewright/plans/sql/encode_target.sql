-- Site replaced by its smoothed flowering rate.
WITH g AS (SELECT avg(flowering) AS g FROM specimens),
c AS (SELECT site, count(*) AS n, avg(flowering) AS m FROM specimens GROUP BY site)
SELECT s.row_index, w * c.m + (1 - w) * g.g AS site_encoded
FROM specimens s JOIN c ON s.site IS NOT DISTINCT FROM c.site, g,
     LATERAL (SELECT 1.0 / (1.0 + exp(-(c.n - 20) / 10.0)) AS w)
