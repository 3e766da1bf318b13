SELECT *, row_number() OVER timeline AS order_number,
       (order_date - lag(order_date) OVER timeline)::INT AS days_since_previous,
       (sum(revenue) OVER timeline)::DECIMAL(20, 2) AS lifetime_revenue
FROM (
  SELECT customer_id, order_id, min(order_date) AS order_date,
         sum(amount)::DECIMAL(20, 2) AS revenue
  FROM purchases WHERE order_id IS NOT NULL GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date, order_id)
