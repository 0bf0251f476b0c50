-- Present count, distinct count and mode of each categorical column.
WITH long AS (
  UNPIVOT (SELECT species, site, collected_on, stem_height, grade,
                  CASE WHEN verified THEN 'true' WHEN NOT verified THEN 'false' END AS verified, notes FROM specimens)
  ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS k FROM c)
SELECT column_name, sum(n) AS count, count(*) AS unique_count, max(value) FILTER (WHERE k = 1) AS mode,
       max(n) FILTER (WHERE k = 1) AS mode_count,
       CASE WHEN column_name = 'verified' THEN 'boolean' ELSE 'string' END AS data_type
FROM r GROUP BY column_name
