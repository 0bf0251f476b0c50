-- Gaussian kernel density of sepal length at 1,000 points, Scott bandwidth.
WITH v AS (SELECT sepal_length_cm AS x FROM specimens WHERE sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm)),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT i AS point, lo - (hi - lo) / 2 + i * (2 * (hi - lo) / 999) AS gx FROM s, range(0, 1000) t(i)),
c AS (SELECT x, count(*) AS w FROM v GROUP BY x)
SELECT CAST(point AS INTEGER) AS point, gx AS x,
       sum(w * exp(-((gx - x) / (sd * pow(n, -0.2))) * ((gx - x) / (sd * pow(n, -0.2))) / 2))
         / (n * sd * pow(n, -0.2) * sqrt(2 * pi())) AS density
FROM g, c, s GROUP BY point, gx, n, sd
