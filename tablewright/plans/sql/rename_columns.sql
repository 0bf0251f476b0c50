SELECT row_index, sepal_width_cm AS sepal_length_cm, sepal_length_cm AS sepal_width_cm FROM specimens
