SELECT * FROM customer_profits
