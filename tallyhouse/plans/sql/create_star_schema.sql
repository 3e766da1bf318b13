WITH counts AS (
  SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_customers
  UNION ALL BY NAME
  SELECT 'dim_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_products
  UNION ALL BY NAME
  SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
  UNION ALL BY NAME
  SELECT 'fact_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_orders
  UNION ALL BY NAME
  SELECT 'fact_sales_targets' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM fact_sales_targets
  UNION ALL BY NAME
  SELECT 'load_tracker' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM load_tracker
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('id', 'customer_id', 'product_id') THEN 'bigint'
            WHEN column_name IN ('month', 'year', 'quantity') THEN 'int'
            WHEN column_name IN ('date', 'order_date') THEN 'date'
            WHEN column_name IN ('amount', 'profit', 'target') THEN 'decimal(10,2)'
            WHEN column_name = 'last_load_date' THEN 'timestamp_ntz'
            ELSE 'string' END AS data_type,
       row_count, row_count - filled AS null_count
FROM (
  UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
