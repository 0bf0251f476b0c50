-- One catalog document per dataset name: latest last_modified, ties to the greatest id.
WITH r AS (SELECT *, count(*) OVER (PARTITION BY dataset_file_name) AS n,
                  row_number() OVER (PARTITION BY dataset_file_name
                                     ORDER BY last_modified DESC NULLS LAST, id DESC) AS k
           FROM dataset_catalog)
SELECT id, dataset_file_name, user_id, last_modified,
       CASE WHEN dataset_file_name IS NULL THEN 1 ELSE n END AS n_merged
FROM r WHERE dataset_file_name IS NULL OR k = 1
