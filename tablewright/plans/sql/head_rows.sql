SELECT * FROM specimens ORDER BY row_index LIMIT 5
