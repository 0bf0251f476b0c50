-- First 100 distinct values of each categorical column by first appearance.
WITH long AS (
  SELECT row_index, column_name, value FROM (
    SELECT row_index, species, site, collected_on, stem_height, grade,
           CASE WHEN verified THEN 'true' WHEN NOT verified THEN 'false' END AS verified, notes FROM specimens)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (species, site, collected_on, stem_height, grade, verified, notes))),
f AS (SELECT column_name, value, min(row_index) AS first_row_index FROM long GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_row_index) - 1 AS INTEGER) AS ordinal
      FROM f)
SELECT column_name, ordinal, value, first_row_index FROM r WHERE ordinal < 100
