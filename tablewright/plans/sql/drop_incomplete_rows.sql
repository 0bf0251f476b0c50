SELECT row_index, species FROM specimens
WHERE id IS NOT NULL AND sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm)
  AND sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm)
  AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)
  AND petal_width_cm IS NOT NULL AND NOT isnan(petal_width_cm)
  AND species IS NOT NULL AND site IS NOT NULL AND collected_on IS NOT NULL AND stem_height IS NOT NULL
  AND stem_count IS NOT NULL AND bloom_score IS NOT NULL AND NOT isnan(bloom_score) AND grade IS NOT NULL
  AND verified IS NOT NULL AND flowering IS NOT NULL AND calib_factor IS NOT NULL AND NOT isnan(calib_factor)
