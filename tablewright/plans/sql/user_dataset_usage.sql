-- Stored datasets per account against the catalog.
WITH d AS (SELECT user_id, dataset_file_name, coalesce(is_copy, false) AS copy, max(dataset_size) AS size
           FROM dataset_catalog WHERE user_id IS NOT NULL AND dataset_file_name IS NOT NULL GROUP BY ALL),
u AS (SELECT user_id, count(*) FILTER (WHERE NOT copy) AS n_originals, count(*) FILTER (WHERE copy) AS n_copies,
             coalesce(sum(size) FILTER (WHERE NOT copy), 0.0) AS stored_mb FROM d GROUP BY user_id)
SELECT a.id AS user_id, a.db_count, coalesce(n_originals, 0) AS n_originals, coalesce(n_copies, 0) AS n_copies,
       coalesce(stored_mb, 0.0) AS stored_mb, coalesce(a.db_count, 0) <> coalesce(n_originals, 0) AS count_mismatch,
       coalesce(n_originals, 0) > 3 AS over_quota
FROM accounts a LEFT JOIN u ON u.user_id = a.id
