SELECT * FROM added_products
