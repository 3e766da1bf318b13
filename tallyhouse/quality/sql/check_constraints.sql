WITH counts (check_name, violations, total) AS (
  SELECT 'customers_pk', count(*) - count(DISTINCT customer_id), count(*) FROM dim_customers
  UNION ALL SELECT 'products_pk', count(*) - count(DISTINCT product_id), count(*) FROM dim_products
  UNION ALL SELECT 'date_unique', count(*) - count(DISTINCT date), count(*) FROM dim_date
  UNION ALL SELECT 'orders_pk', count(*) - count(DISTINCT order_id), count(*) FROM fact_orders
  UNION ALL SELECT 'customer_fk', count(customer_id), (SELECT count(*) FROM fact_orders)
            FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
  UNION ALL SELECT 'product_fk', count(product_id), (SELECT count(*) FROM fact_orders)
            FROM fact_orders ANTI JOIN dim_products USING (product_id)
  UNION ALL SELECT 'name_length', count(*) FILTER (length(customer_name) > 255), count(*)
            FROM dim_customers
  UNION ALL SELECT 'state_length', count(*) FILTER (length(state) > 100), count(*)
            FROM dim_customers
  UNION ALL SELECT 'city_length', count(*) FILTER (length(city) > 100), count(*)
            FROM dim_customers
  UNION ALL SELECT 'category_length', count(*) FILTER (length(category) > 100), count(*)
            FROM dim_products
  UNION ALL SELECT 'sub_category_length', count(*) FILTER (length(sub_category) > 100), count(*)
            FROM dim_products
  UNION ALL SELECT 'target_category_length', count(*) FILTER (length(category) > 100), count(*)
            FROM fact_sales_targets
)
SELECT *, if(check_name = 'orders_pk', 'warning', 'critical') AS severity, violations = 0 AS passed
FROM counts
