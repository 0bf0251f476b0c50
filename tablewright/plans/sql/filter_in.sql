SELECT row_index, species, grade FROM specimens
WHERE species IN ('Florix-alba', 'Florix-lutea') AND grade IN ('low', 'high')
