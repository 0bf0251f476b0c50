-- Min, mean and max of sepal length per run of ceil(n / 1000) positions.
WITH p AS (SELECT row_number() OVER (ORDER BY row_index) - 1 AS position,
                  CASE WHEN isnan(sepal_length_cm) THEN NULL ELSE sepal_length_cm END AS v FROM specimens),
s AS (SELECT greatest(1, CAST(ceil(count(*) / 1000.0) AS BIGINT)) AS step FROM specimens)
SELECT position // step AS bucket, (position // step) * step AS first_position,
       min(v) AS min_value, avg(v) AS mean_value, max(v) AS max_value, count(v) AS n_present
FROM p, s GROUP BY ALL
