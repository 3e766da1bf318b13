WITH counts (table_name, removed_rows, total) AS (
  SELECT 'fact_orders', count(*) FILTER (order_date > DATE '2023-12-31'), count(*) FROM fact_orders
  UNION ALL
  SELECT 'dim_date', count(*) FILTER (date > DATE '2023-12-31'), count(*) FROM dim_date
  UNION ALL
  SELECT 'load_tracker', count(*) FILTER (last_load_date >= TIMESTAMP '2024-01-01'), count(*)
  FROM load_tracker
  UNION ALL
  SELECT 'dim_customers', count(*) FILTER (customer_id IN (
    SELECT customer_id FROM fact_orders WHERE order_date > DATE '2023-12-31'
    EXCEPT
    SELECT customer_id FROM fact_orders WHERE order_date <= DATE '2023-12-31' OR order_date IS NULL
  )), count(*)
  FROM dim_customers
)
SELECT table_name, removed_rows, total - removed_rows AS remaining_rows FROM counts
