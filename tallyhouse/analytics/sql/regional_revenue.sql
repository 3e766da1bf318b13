WITH places AS (
  SELECT customer_id, state, city FROM dim_customers
  QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY state NULLS LAST, city NULLS LAST) = 1
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY state), 0)::DOUBLE AS state_share
FROM (
  SELECT state, city, count(DISTINCT customer_id) AS customers,
         count(DISTINCT order_id) AS order_count,
         coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
         coalesce(sum(profit), 0)::DECIMAL(20, 2) AS profit
  FROM fact_orders LEFT JOIN places USING (customer_id)
  GROUP BY ALL
)
