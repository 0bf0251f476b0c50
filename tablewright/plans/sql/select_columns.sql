SELECT row_index, species, petal_length_cm, site FROM specimens
