-- Stem height parsed leniently: only plain decimal numbers become doubles.
SELECT row_index,
       CASE WHEN regexp_full_match(trim(stem_height, E' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(stem_height, E' \t') AS DOUBLE) END AS stem_height
FROM specimens
