WITH headers AS (
  SELECT order_id, date_trunc('month', order_date)::DATE AS month_start, arrived_at::DATE AS since,
         lead(arrived_at::DATE) OVER (PARTITION BY order_id ORDER BY arrived_at, src_pos) AS until
  FROM dated_orders WHERE order_date IS NOT NULL
),
spells AS (
  SELECT month_start, greatest(since, arrived_at::DATE) AS counted, until, amount
  FROM headers JOIN raw_order_details USING (order_id)
  WHERE until IS NULL OR counted < until
),
changes AS (
  SELECT month_start, as_of_date, sum(sign) AS lines, coalesce(sum(sign * amount), 0) AS change
  FROM (SELECT *, unnest([counted, until]) AS as_of_date, unnest([1, -1]) AS sign FROM spells)
  WHERE as_of_date IS NOT NULL
  GROUP BY ALL
)
SELECT month_start, as_of_date, (sum(lines) OVER so_far)::BIGINT AS line_count,
       (sum(change) OVER so_far)::DECIMAL(20, 2) AS revenue,
       change::DECIMAL(20, 2) AS revenue_change, as_of_date > last_day(month_start) AS restated
FROM changes
WHERE lines <> 0 OR change <> 0
WINDOW so_far AS (PARTITION BY month_start ORDER BY as_of_date)
