-- Each species value's share of the rows where species is present.
SELECT species AS value, count(*) AS count,
       round_even(100.0 * count(*) / (SELECT count(species) FROM specimens), 1) AS pct
FROM specimens WHERE species IS NOT NULL GROUP BY species
