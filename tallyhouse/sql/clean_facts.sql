-- The facts that staging accepts.
SELECT * FROM fact_orders
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0 AND profit >= -2 * amount
