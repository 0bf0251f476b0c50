SELECT row_index, coalesce(stem_count, 0) AS stem_count FROM specimens
