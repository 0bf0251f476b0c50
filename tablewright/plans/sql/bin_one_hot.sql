-- Equal-width bins of petal length as indicators petal_bin_0..4.
WITH v AS (SELECT row_index, petal_length_cm AS x FROM specimens
           WHERE petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT row_index,
             (SELECT count(*) FROM range(1, 5) t(i) WHERE lo + i * ((hi - lo) / 5) <= x + 1e-8 + 1e-5 * abs(x)) AS bin
      FROM v, s)
SELECT row_index, 'petal_bin_' || i AS indicator, CAST(bin = i AS INTEGER) AS value FROM b, range(0, 5) t(i)
