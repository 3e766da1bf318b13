SELECT order_id, order_date, customer_name, state, city, category, sub_category,
       quantity, amount, profit
FROM dated_orders
JOIN raw_order_details USING (order_id)
ANTI JOIN fact_orders USING (order_id)
WHERE order_date <= (SELECT mark FROM load_watermark)
