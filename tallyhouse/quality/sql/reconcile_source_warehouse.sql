WITH sides AS (
  SELECT true AS exported, order_id, order_date, amount
  FROM dated_orders JOIN raw_order_details USING (order_id)
  UNION ALL
  SELECT false, order_id, order_date, amount FROM fact_orders WHERE order_id IS NOT NULL
),
compared AS (
  SELECT order_id,
         count(*) FILTER (exported) AS source_lines,
         count(*) FILTER (NOT exported) AS stored_lines,
         coalesce(sum(amount) FILTER (exported), 0)::DECIMAL(20, 2) AS source_amount,
         coalesce(sum(amount) FILTER (NOT exported), 0)::DECIMAL(20, 2) AS stored_amount
  FROM sides
  WHERE order_date BETWEEN DATE '2024-01-01'
                       AND (SELECT max(last_load_date)::DATE FROM load_tracker)
  GROUP BY ALL
)
SELECT order_id,
       CASE WHEN stored_lines = 0 THEN 'missing_in_warehouse'
            WHEN source_lines = 0 THEN 'missing_in_source' ELSE 'different' END AS status,
       * EXCLUDE (order_id)
FROM compared
WHERE source_lines <> stored_lines OR source_amount <> stored_amount
