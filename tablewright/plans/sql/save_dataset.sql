SELECT * FROM specimens
