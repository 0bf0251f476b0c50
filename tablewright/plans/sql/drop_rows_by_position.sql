-- Drop positions 1000 to 1999 and renumber.
WITH p AS (SELECT row_index, row_number() OVER (ORDER BY row_index) - 1 AS position FROM specimens)
SELECT row_index, row_number() OVER (ORDER BY position) - 1 AS new_position FROM p
WHERE position NOT BETWEEN 1000 AND 1999
