SELECT row_index, CASE WHEN bloom_score > 0 AND NOT isnan(bloom_score) THEN ln(bloom_score)
                       WHEN bloom_score = 0 THEN '-inf'::DOUBLE END AS bloom_score
FROM specimens
