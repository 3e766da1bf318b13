WITH calendar AS (
  SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
           AS order_date
  FROM fact_orders
),
days AS (
  SELECT order_date, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
         count(DISTINCT order_id) AS order_count
  FROM calendar LEFT JOIN fact_orders USING (order_date)
  GROUP BY ALL
)
SELECT *,
       (sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING))::DECIMAL(20, 2) AS revenue_28d,
       (sum(revenue) OVER (ORDER BY order_date))::DECIMAL(20, 2) AS running_revenue
FROM days
