-- Species ascending, then petal length descending, gaps last, ties by row_index.
SELECT row_number() OVER (ORDER BY species ASC NULLS LAST,
         CASE WHEN isnan(petal_length_cm) THEN NULL ELSE petal_length_cm END DESC NULLS LAST, row_index) - 1
         AS sort_position, row_index, species, petal_length_cm
FROM specimens
