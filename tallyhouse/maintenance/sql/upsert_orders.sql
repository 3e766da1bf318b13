WITH winners AS (
  SELECT * FROM dated_orders WHERE order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, src_pos DESC) = 1
),
exported AS (
  SELECT order_id, order_date, quantity, amount, profit
  FROM winners JOIN raw_order_details USING (order_id)
)
SELECT *, if(order_id IN (SELECT order_id FROM fact_orders), 'replaced', 'inserted') AS action
FROM exported
UNION ALL
SELECT order_id, order_date, quantity, amount, profit, 'kept'
FROM fact_orders ANTI JOIN exported USING (order_id)
