-- Five equal-frequency bins of petal length with exact interpolated edges; close edges merge.
WITH v AS (SELECT row_index, petal_length_cm AS x FROM specimens
           WHERE petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)),
q AS (SELECT quantile_cont(x, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS e FROM v),
k AS (SELECT list_filter(e, lambda x, i: i = 1 OR x - e[i - 1] > 1e-8) AS e FROM q)
SELECT row_index, CAST(len(list_filter(e[2:len(e) - 1], lambda t: t <= x + 1e-8 + 1e-5 * abs(x))) AS BIGINT) AS bin
FROM v, k
