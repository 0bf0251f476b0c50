-- Shape, type and role of each column, and its first five values as text.
WITH h AS (SELECT * FROM specimens ORDER BY row_index LIMIT 5),
long AS (SELECT row_index, column_name, value FROM (
    SELECT row_index, CAST(id AS VARCHAR) AS id, CAST(sepal_length_cm AS VARCHAR) AS sepal_length_cm,
           CAST(sepal_width_cm AS VARCHAR) AS sepal_width_cm, CAST(petal_length_cm AS VARCHAR) AS petal_length_cm,
           CAST(petal_width_cm AS VARCHAR) AS petal_width_cm, species, site, collected_on, stem_height,
           CAST(stem_count AS VARCHAR) AS stem_count, CAST(bloom_score AS VARCHAR) AS bloom_score, grade,
           CAST(verified AS VARCHAR) AS verified, notes, CAST(flowering AS VARCHAR) AS flowering,
           CAST(calib_factor AS VARCHAR) AS calib_factor, CAST(unnamed_16 AS VARCHAR) AS unnamed_16 FROM h)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, sepal_length_cm, sepal_width_cm, petal_length_cm,
      petal_width_cm, species, site, collected_on, stem_height, stem_count, bloom_score, grade, verified, notes,
      flowering, calib_factor, unnamed_16))),
l AS (SELECT column_name, list(CASE WHEN value IN ('nan', 'NaN') THEN NULL ELSE value END ORDER BY row_index)
      AS head_values FROM long GROUP BY column_name),
c AS (SELECT column_name, CAST(ordinal_position - 2 AS INTEGER) AS position, data_type
      FROM information_schema.columns WHERE table_name = 'specimens' AND column_name <> 'row_index'),
n AS (SELECT count(*) AS n_rows FROM specimens)
SELECT c.column_name, position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BOOLEAN' THEN 'boolean' END AS data_type,
       CASE WHEN data_type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical' ELSE 'numerical' END AS role,
       n_rows, 17 AS n_columns, n_rows * 17 AS n_values, l.head_values
FROM c JOIN l USING (column_name), n
