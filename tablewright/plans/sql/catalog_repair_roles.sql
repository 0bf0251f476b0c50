-- Stale role lists rewritten from each document's recorded column types.
WITH e AS (SELECT id, dataset_file_name, numerical_column_list, categorical_column_list, column_datatypes,
  CASE WHEN column_datatypes IS NOT NULL THEN
    coalesce([x."column" FOR x IN column_datatypes IF NOT coalesce(x.dtype IN ('object', 'bool'), false)], [])
  END AS expected_numerical,
  CASE WHEN column_datatypes IS NOT NULL THEN
    coalesce([x."column" FOR x IN column_datatypes IF coalesce(x.dtype IN ('object', 'bool'), false)], [])
  END AS expected_categorical
  FROM dataset_catalog),
s AS (SELECT *, coalesce(CASE WHEN column_datatypes IS NOT NULL THEN
         (expected_numerical IS DISTINCT FROM numerical_column_list)
         OR (expected_categorical IS DISTINCT FROM categorical_column_list) END, false) AS repaired FROM e)
SELECT id, dataset_file_name,
       CASE WHEN repaired THEN expected_numerical ELSE numerical_column_list END AS numerical_column_list,
       CASE WHEN repaired THEN expected_categorical ELSE categorical_column_list END AS categorical_column_list,
       repaired
FROM s
