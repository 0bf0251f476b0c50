-- Type and role of each column; the first 100 distinct values of categorical ones.
WITH long AS (
  SELECT row_index, column_name, value FROM (
    SELECT row_index, species, site, collected_on, stem_height, grade,
           CASE WHEN verified THEN 'true' WHEN NOT verified THEN 'false' END AS verified, notes FROM specimens)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (species, site, collected_on, stem_height, grade, verified, notes))),
f AS (SELECT column_name, value, min(row_index) AS first FROM long GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first) AS k FROM f),
l AS (SELECT column_name, list(value ORDER BY first) AS distinct_values FROM r WHERE k <= 100 GROUP BY column_name),
c AS (SELECT column_name, CAST(ordinal_position - 2 AS INTEGER) AS position, data_type
      FROM information_schema.columns WHERE table_name = 'specimens' AND column_name <> 'row_index')
SELECT c.column_name, position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BOOLEAN' THEN 'boolean' END AS data_type,
       CASE WHEN data_type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical' ELSE 'numerical' END AS role,
       l.distinct_values
FROM c LEFT JOIN l USING (column_name)
