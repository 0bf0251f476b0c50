-- Four columns under every encoder, one row per specimen and column.
WITH long AS (
  SELECT row_index, flowering, unnest(['species', 'site', 'grade', 'verified']) AS column_name,
         unnest([species, site, grade, CAST(verified AS VARCHAR)]) AS v FROM specimens),
cats AS (
  SELECT column_name, v, count(*) AS frequency, count(flowering) AS n, avg(flowering) AS m,
         row_number() OVER (PARTITION BY column_name ORDER BY v IS NULL, min(row_index)) AS category_no,
         count(*) OVER (PARTITION BY column_name) AS c FROM long GROUP BY column_name, v),
g AS (SELECT avg(flowering) AS g, count(*) AS total FROM specimens)
SELECT l.row_index, l.column_name, k.category_no,
       [CAST((k.category_no >> CAST(i AS BIGINT)) & 1 AS INTEGER) FOR i IN range(CAST(ceil(log2(k.c + 1)) AS BIGINT) - 1, -1, -1)] AS bits,
       k.frequency, k.frequency / g.total AS share,
       CASE WHEN k.n = 0 THEN g.g ELSE k.m / (1 + exp(-(k.n - 20) / 10.0)) + g.g * (1 - 1 / (1 + exp(-(k.n - 20) / 10.0))) END AS target_code,
       CASE WHEN k.n > 1 THEN k.m ELSE g.g END AS leave_one_out_code
FROM long l JOIN cats k ON l.column_name = k.column_name AND l.v IS NOT DISTINCT FROM k.v, g
