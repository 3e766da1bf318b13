-- Revenue per category and month.
SELECT category, date_trunc('month', order_date)::DATE AS month_start,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM fact_orders
LEFT JOIN (SELECT product_id, min(category) AS category FROM dim_products GROUP BY ALL)
  USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
