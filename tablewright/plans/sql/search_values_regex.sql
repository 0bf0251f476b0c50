-- Species values matching florix-(alba|rosé) at their start, ignoring case.
SELECT CAST(row_number() OVER (ORDER BY min(row_index)) - 1 AS INTEGER) AS ordinal, species AS value,
       min(row_index) AS first_row_index
FROM specimens WHERE regexp_matches(species, '^(?i:florix-(alba|rosé))') GROUP BY species
