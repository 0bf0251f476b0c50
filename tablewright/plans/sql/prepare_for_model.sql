-- Drop species Florix-nana, fill petal length with its median, scale to 0..1, count rows per site.
WITH kept AS (SELECT row_index, site, CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS x
              FROM specimens WHERE species IS DISTINCT FROM 'Florix-nana'),
med AS (SELECT quantile_cont(x, 0.5) AS m FROM kept),
filled AS (SELECT row_index, site, coalesce(x, m) AS x FROM kept, med),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM filled)
SELECT row_index, CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS petal_length_scaled,
       count(*) OVER (PARTITION BY site) AS site_count
FROM filled, s
