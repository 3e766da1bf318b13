WITH judged AS (
  SELECT *, CASE
      WHEN order_id IS NULL THEN 'null_order_id'
      WHEN order_date IS NULL THEN 'null_date'
      WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
      WHEN profit IS NULL OR profit < -2 * amount THEN 'bad_profit'
    END AS fault
  FROM fact_orders
),
placed AS (
  SELECT *,
         row_number() OVER (PARTITION BY order_id, fault ORDER BY order_date, amount DESC) AS place
  FROM judged
)
SELECT date_trunc('month', order_date)::DATE AS month_start,
       coalesce(fault, if(place = 1, 'kept', 'extra_line')) AS outcome,
       count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM placed
GROUP BY ALL
