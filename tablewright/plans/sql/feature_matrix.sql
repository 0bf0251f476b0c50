-- Median-filled standardized measurements and one indicator per species, in long form.
WITH v AS (SELECT row_index, species,
  CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS sepal_length_cm,
  CASE WHEN isnan(sepal_width_cm) THEN NULL ELSE sepal_width_cm END AS sepal_width_cm,
  CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END AS petal_length_cm,
  CASE WHEN isnan(petal_width_cm) THEN NULL ELSE petal_width_cm END AS petal_width_cm FROM specimens),
long AS (SELECT row_index, feature, x FROM v
  UNPIVOT INCLUDE NULLS (x FOR feature IN (sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm))),
med AS (SELECT feature, quantile_cont(x, 0.5) AS m FROM long GROUP BY feature),
filled AS (SELECT row_index, feature, coalesce(x, m) AS x FROM long JOIN med USING (feature)),
s AS (SELECT feature, avg(x) AS mu, stddev_pop(x) AS sd FROM filled GROUP BY feature),
numeric AS (SELECT row_index, feature, CASE WHEN sd = 0 THEN 0.0 ELSE (x - mu) / sd END AS value
            FROM filled JOIN s USING (feature)),
names AS (SELECT DISTINCT species FROM specimens)
SELECT * FROM numeric
UNION ALL
SELECT v.row_index, 'Species_' || coalesce(n.species, 'nan') AS feature,
       CASE WHEN v.species IS NOT DISTINCT FROM n.species THEN 1.0 ELSE 0.0 END AS value
FROM v, names n
