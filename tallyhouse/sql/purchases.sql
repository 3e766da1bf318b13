-- The facts in which a known customer paid something on a known day.
SELECT * FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0
