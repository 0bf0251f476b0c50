SELECT species AS value, count(*) AS count FROM specimens WHERE species IS NOT NULL GROUP BY species
