SELECT row_index, CASE species WHEN 'florix-alba' THEN 'Florix-alba' WHEN 'FLORIX-RUBRA' THEN 'Florix-rubra'
                               WHEN 'Florix-Rubra' THEN 'Florix-rubra' ELSE species END AS species
FROM specimens
