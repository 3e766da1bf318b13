WITH starts AS (
  SELECT * FROM dated_orders WHERE order_id IS NOT NULL
  QUALIFY [order_date::VARCHAR, customer_name, state, city] IS DISTINCT FROM
    lag([order_date::VARCHAR, customer_name, state, city])
      OVER (PARTITION BY order_id ORDER BY arrived_at, src_pos)
)
SELECT order_id, (row_number() OVER arrival)::INT AS version, order_date, customer_name, state,
       city, arrived_at AS valid_from, lead(arrived_at) OVER arrival AS valid_to
FROM starts
WINDOW arrival AS (PARTITION BY order_id ORDER BY arrived_at, src_pos)
