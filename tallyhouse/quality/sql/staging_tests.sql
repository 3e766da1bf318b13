WITH tested AS (
  SELECT 'fact_orders' AS table_name, *, true AS present FROM fact_orders
  UNION ALL SELECT 'stg_fact_orders', *, true FROM staged_orders
),
counts AS (
  SELECT table_name, count(present) AS total,
         count(DISTINCT order_id) FILTER (copies > 1) AS unique_order_id,
         count(present) - count(order_id) AS not_null_order_id,
         count(present) - count(order_date) AS not_null_order_date,
         count(present) - count(amount) AS not_null_amount,
         count(present) - count(profit) AS not_null_profit,
         count(*) FILTER (amount <= 0) AS amount_positive,
         count(*) FILTER (profit < -2 * amount) AS profit_floor
  FROM (VALUES ('fact_orders'), ('stg_fact_orders')) names (table_name)
  LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, order_id) AS copies FROM tested)
    USING (table_name)
  GROUP BY ALL
)
SELECT table_name, check_name, violations, total, violations = 0 AS passed
FROM (
  UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total)) INTO NAME check_name VALUE violations
)
