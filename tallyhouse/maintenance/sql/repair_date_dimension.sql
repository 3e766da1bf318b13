WITH dates AS (
  SELECT date, sum(listing) AS listed, sum(1 - listing)::BIGINT AS line_count,
         sum(amount) AS revenue
  FROM (
    SELECT date, 1 AS listing, NULL AS amount FROM dim_date
    UNION ALL
    SELECT order_date, 0, amount FROM fact_orders WHERE order_date IS NOT NULL
  )
  GROUP BY ALL
)
SELECT date, if(listed = 0, 'added', 'deduplicated') AS action, line_count,
       coalesce((1 - listed)::INT * revenue, 0)::DECIMAL(20, 2) AS revenue_correction
FROM dates
WHERE listed <> 1
