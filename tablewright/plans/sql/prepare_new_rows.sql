WITH t AS (
  SELECT * REPLACE (CASE WHEN NOT isnan(sepal_width_cm) THEN sepal_width_cm END AS sepal_width_cm) FROM specimens),
train AS (SELECT * FROM t WHERE verified),
med AS (
  SELECT median(sepal_length_cm) AS a, median(sepal_width_cm) AS b, median(petal_length_cm) AS c, median(petal_width_cm) AS d,
         avg(flowering) AS g, count(*) AS n FROM train),
fit AS (
  SELECT avg(coalesce(sepal_length_cm, a)) AS ma, stddev_pop(coalesce(sepal_length_cm, a)) AS sa,
         avg(coalesce(sepal_width_cm, b)) AS mb, stddev_pop(coalesce(sepal_width_cm, b)) AS sb,
         avg(coalesce(petal_length_cm, c)) AS mc, stddev_pop(coalesce(petal_length_cm, c)) AS sc,
         avg(coalesce(petal_width_cm, d)) AS md, stddev_pop(coalesce(petal_width_cm, d)) AS sd FROM train, med),
sites AS (
  SELECT site, count(flowering) AS k, avg(flowering) AS m, 1 / (1 + exp(-(count(flowering) - 20) / 10.0)) AS w FROM train GROUP BY site),
kinds AS (SELECT species, count(*) AS k FROM train GROUP BY species)
SELECT row_index, (coalesce(sepal_length_cm, a) - ma) / sa AS sepal_length_cm, (coalesce(sepal_width_cm, b) - mb) / sb AS sepal_width_cm,
       (coalesce(petal_length_cm, c) - mc) / sc AS petal_length_cm, (coalesce(petal_width_cm, d) - md) / sd AS petal_width_cm,
       CASE WHEN coalesce(s.k, 0) = 0 THEN g ELSE w * m + (1 - w) * g END AS site_code, coalesce(kinds.k, 0) / n AS species_share
FROM t CROSS JOIN med CROSS JOIN fit
LEFT JOIN sites s ON t.site IS NOT DISTINCT FROM s.site
LEFT JOIN kinds ON t.species IS NOT DISTINCT FROM kinds.species
WHERE NOT coalesce(verified, false)
