-- Shape, type and role of each data column of specimens.
WITH c AS (SELECT column_name, CAST(ordinal_position - 2 AS INTEGER) AS position, data_type
           FROM information_schema.columns WHERE table_name = 'specimens' AND column_name <> 'row_index'),
n AS (SELECT count(*) AS n_rows FROM specimens)
SELECT column_name, position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type,
       CASE WHEN data_type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical' ELSE 'numerical' END AS role,
       n_rows, CAST((SELECT count(*) FROM c) AS INTEGER) AS n_columns, n_rows * (SELECT count(*) FROM c) AS n_values
FROM c, n
