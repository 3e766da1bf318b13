WITH counts (check_name, table_name, violations, total, allowed) AS (
  SELECT 'null_measures', 'fact_orders',
         count(*) FILTER (amount IS NULL OR profit IS NULL OR quantity IS NULL), count(*), NULL
  FROM fact_orders
  UNION ALL
  SELECT 'duplicate_orders', 'fact_orders', count(*) - count(DISTINCT order_id), count(*),
         count(*) // 10
  FROM fact_orders
  UNION ALL
  SELECT 'product_fk', 'fact_orders', count(*), (SELECT count(*) FROM fact_orders), NULL
  FROM fact_orders ANTI JOIN dim_products USING (product_id)
  UNION ALL
  SELECT 'null_customers', 'dim_customers', count(*) - count(customer_name), count(*), 50
  FROM dim_customers
  UNION ALL
  SELECT 'null_products', 'dim_products', count(*) - count(category || sub_category), count(*), NULL
  FROM dim_products
)
SELECT check_name, table_name, violations, total,
       if(allowed IS NULL, 'critical', 'warning') AS severity,
       violations <= coalesce(allowed, 0) AS passed,
       bool_and(allowed IS NOT NULL OR violations = 0) OVER () AS gate_passed
FROM counts
