-- Ten equal-width bins of petal length; the last bin includes the maximum.
WITH v AS (SELECT CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS x FROM specimens),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT i AS bin, lo + i * (hi - lo) / 10 AS lower, lo + (i + 1) * (hi - lo) / 10 AS upper
      FROM s, range(0, 10) t(i)),
c AS (SELECT (SELECT count(*) FROM s, range(1, 10) t(i) WHERE x >= lo + i * (hi - lo) / 10) AS bin, count(*) AS n
      FROM v WHERE x IS NOT NULL GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lower, upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b LEFT JOIN c ON b.bin = c.bin
