SELECT row_index, species, site, collected_on, stem_height, grade, verified, notes FROM specimens
