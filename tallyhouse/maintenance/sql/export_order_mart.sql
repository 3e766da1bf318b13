SELECT order_id, order_date, customer_name, state, city, category, sub_category,
       quantity, amount, profit, year(order_date)::INT AS year, month(order_date)::INT AS month
FROM fact_orders
LEFT JOIN least_customers USING (customer_id)
LEFT JOIN least_products USING (product_id)
