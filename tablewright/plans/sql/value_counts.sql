-- Rows per present species value, ranked by count then value.
SELECT species AS value, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, species) AS INTEGER) AS rank
FROM specimens WHERE species IS NOT NULL GROUP BY species
