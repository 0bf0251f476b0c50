SELECT row_index, species, grade FROM specimens
WHERE NOT coalesce(species IN ('Florix-nana', 'FLORIX-RUBRA'), false) AND NOT coalesce(grade = 'n/a', false)
