WITH v AS (SELECT row_index, CASE WHEN isnan(petal_width_cm) THEN NULL ELSE petal_width_cm END AS x FROM specimens)
SELECT row_index, coalesce(x, (SELECT avg(x) FROM v)) AS petal_width_cm FROM v
