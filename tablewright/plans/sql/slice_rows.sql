-- Row positions 1000 to 1009.
SELECT * FROM (SELECT row_number() OVER (ORDER BY row_index) - 1 AS position, row_index, species FROM specimens)
WHERE position >= 1000 AND position < 1010
