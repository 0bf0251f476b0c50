WITH m AS (SELECT species FROM specimens WHERE species IS NOT NULL GROUP BY species
           ORDER BY count(*) DESC, species LIMIT 1)
SELECT row_index, coalesce(s.species, (SELECT species FROM m)) AS species FROM specimens s
