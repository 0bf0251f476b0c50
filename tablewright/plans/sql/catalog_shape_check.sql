-- Catalog documents whose value count or column lists disagree with their shape.
WITH c AS (SELECT id, dataset_file_name, n_rows, n_columns, n_values,
  n_values = n_rows * n_columns AS values_match,
  len(column_list) = n_columns AS columns_match,
  len(column_datatypes) = n_columns AS types_match
  FROM dataset_catalog)
SELECT * FROM c WHERE NOT values_match OR NOT columns_match OR NOT types_match
