WITH shares AS (
  SELECT customer_id, revenue, sum(revenue) OVER () AS total,
         sum(revenue) OVER (ORDER BY revenue DESC) AS through,
         sum(revenue) OVER (PARTITION BY revenue) AS tied
  FROM (
    SELECT customer_id, sum(amount)::DECIMAL(20, 2) AS revenue
    FROM fact_orders WHERE customer_id IS NOT NULL AND amount > 0 GROUP BY ALL
  )
)
SELECT customer_id, revenue, through::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (through - tied) * 100 < total * 80 THEN 'A'
            WHEN (through - tied) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares
