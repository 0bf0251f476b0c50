WITH cells AS (
  UNPIVOT (SELECT species, site, collected_on, stem_height, grade, notes FROM specimens)
  ON species, site, collected_on, stem_height, grade, notes INTO NAME column_name VALUE value),
counted AS (
  SELECT column_name, value, count(*) AS n_rows,
         trim(regexp_replace(lower(nfc_normalize(value)), '\s+', ' ', 'g')) AS label
  FROM cells GROUP BY column_name, value),
usual AS (
  SELECT *, first_value(value) OVER (PARTITION BY column_name, label ORDER BY n_rows DESC, value) AS replacement FROM counted)
SELECT column_name, value, replacement, n_rows FROM usual WHERE value <> replacement
