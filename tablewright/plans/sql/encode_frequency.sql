-- Site replaced by its row count and share of all rows.
WITH c AS (SELECT site, count(*) AS n FROM specimens GROUP BY site)
SELECT s.row_index, c.n AS site_count, c.n / (SELECT count(*) FROM specimens) AS site_share
FROM specimens s JOIN c ON s.site IS NOT DISTINCT FROM c.site
