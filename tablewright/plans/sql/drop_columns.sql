SELECT * EXCLUDE (notes, unnamed_16) FROM specimens
