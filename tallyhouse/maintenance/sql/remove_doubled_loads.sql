WITH copies AS (SELECT *, count(*) AS n FROM fact_orders GROUP BY ALL),
usual AS (
  SELECT order_date, n AS times, count(*) AS repeated_lines,
         count(DISTINCT order_id) AS repeated_orders
  FROM copies
  GROUP BY order_date, n
  QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY count(*) DESC, n DESC) = 1
)
SELECT order_date, times, count(*) AS distinct_lines, repeated_lines, repeated_orders,
       sum(n - ceil(n / times)::BIGINT)::BIGINT AS surplus_lines,
       coalesce(sum((n - ceil(n / times)::BIGINT) * amount), 0)::DECIMAL(20, 2) AS surplus_revenue,
       CASE WHEN repeated_lines * 100 < 80 * count(*) THEN 'too_few_lines'
            WHEN repeated_orders < 5 THEN 'too_few_orders'
            ELSE 'removed'
       END AS action
FROM copies JOIN usual USING (order_date)
WHERE times > 1
GROUP BY order_date, times, repeated_lines, repeated_orders
