SELECT row_index, CASE WHEN isnan(bloom_score) THEN NULL WHEN bloom_score > 709.78 THEN 'inf'::DOUBLE
                       ELSE exp(bloom_score) END AS bloom_score
FROM specimens
