SELECT * FROM ten_best_customers
