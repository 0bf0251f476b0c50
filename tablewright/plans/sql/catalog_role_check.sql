-- Catalog documents whose recorded role lists disagree with their recorded types.
WITH e AS (SELECT id, dataset_file_name, numerical_column_list, categorical_column_list, column_datatypes,
  CASE WHEN column_datatypes IS NOT NULL THEN
    coalesce([x."column" FOR x IN column_datatypes IF NOT coalesce(x.dtype IN ('object', 'bool'), false)], [])
  END AS expected_numerical,
  CASE WHEN column_datatypes IS NOT NULL THEN
    coalesce([x."column" FOR x IN column_datatypes IF coalesce(x.dtype IN ('object', 'bool'), false)], [])
  END AS expected_categorical
  FROM dataset_catalog)
SELECT id, dataset_file_name, expected_numerical, expected_categorical,
       CASE WHEN column_datatypes IS NOT NULL THEN
         (expected_numerical IS DISTINCT FROM numerical_column_list)
         OR (expected_categorical IS DISTINCT FROM categorical_column_list) END AS stale
FROM e
