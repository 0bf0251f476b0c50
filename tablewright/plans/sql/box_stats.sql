-- Quartiles, whiskers within 1.5 IQR, and the outliers of petal length.
WITH v AS (SELECT CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS x FROM specimens),
q AS (SELECT count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
             quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lw,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS uw FROM v, q)
SELECT n, q1, med AS median, q3, q3 - q1 AS iqr, lw AS lower_whisker, uw AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < lw OR x > uw) AS n_outliers,
       coalesce((SELECT list(x ORDER BY x) FROM v WHERE x < lw OR x > uw), []::DOUBLE[]) AS outliers
FROM q, w
