SELECT order_date, amount, row_number() OVER (ORDER BY amount DESC, order_date) AS revenue_rank
FROM staged_orders
