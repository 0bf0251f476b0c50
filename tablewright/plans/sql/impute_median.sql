WITH v AS (SELECT row_index, CASE WHEN isnan(sepal_width_cm) THEN NULL ELSE sepal_width_cm END AS x FROM specimens)
SELECT row_index, coalesce(x, (SELECT quantile_cont(x, 0.5) FROM v)) AS sepal_width_cm FROM v
