-- Species values starting with 'florix-r', ignoring case, by first appearance.
SELECT CAST(row_number() OVER (ORDER BY min(row_index)) - 1 AS INTEGER) AS ordinal, species AS value,
       min(row_index) AS first_row_index
FROM specimens WHERE starts_with(lower(species), 'florix-r') GROUP BY species
