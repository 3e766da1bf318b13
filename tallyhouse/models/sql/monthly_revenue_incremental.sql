WITH facts AS (
  SELECT order_date, customer_id, amount FROM fact_orders
  UNION ALL
  SELECT order_date, customer_id, amount
  FROM keyed_headers h JOIN raw_order_details l ON h.order_id IS NOT DISTINCT FROM l.order_id
)
SELECT year, month, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers, count(*) AS total_orders,
       make_date(year, month, 1) IN (
         SELECT date_trunc('month', order_date)::DATE FROM batch_headers) AS updated
FROM (SELECT * FROM dim_date UNION ALL BY NAME SELECT * FROM added_dates)
LEFT JOIN facts ON date = order_date
GROUP BY year, month
