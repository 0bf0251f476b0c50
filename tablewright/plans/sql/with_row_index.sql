-- Dense row positions in row_index order.
SELECT row_index, row_number() OVER (ORDER BY row_index) - 1 AS position FROM specimens
