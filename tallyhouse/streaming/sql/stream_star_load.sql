SELECT h.order_id, order_date, customer_name, state, city, category, sub_category,
       quantity, amount, profit
FROM dated_orders h JOIN raw_order_details l ON h.order_id IS NOT DISTINCT FROM l.order_id
WHERE order_date IS NOT NULL
