SELECT * FROM added_customers
