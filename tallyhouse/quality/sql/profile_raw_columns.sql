WITH cells AS (
  SELECT 'raw_orders' AS table_name, column_name, value FROM raw_orders
  UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (order_id, order_date, customer_name, state, city))
  UNION ALL
  SELECT 'raw_order_details', column_name, value FROM raw_order_details
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, category, sub_category))
  UNION ALL
  SELECT 'raw_sales_targets', column_name, value FROM raw_sales_targets
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (month_label, category))
),
names (table_name, column_name) AS (
  SELECT 'raw_orders', unnest(['order_id', 'order_date', 'customer_name', 'state', 'city'])
  UNION ALL SELECT 'raw_order_details', unnest(['order_id', 'category', 'sub_category'])
  UNION ALL SELECT 'raw_sales_targets', unnest(['month_label', 'category'])
)
SELECT table_name, column_name, count(copies) AS row_count,
       count(copies) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value[1] IN (' ', E'\t') OR value[-1] IN (' ', E'\t')) AS padded_count,
       count(DISTINCT value) AS distinct_count,
       coalesce(max(copies), 0) AS top_count,
       coalesce(max(length(value)), 0)::INT AS max_length
FROM names
LEFT JOIN (
  SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM cells
) USING (table_name, column_name)
GROUP BY ALL
