WITH loads AS (
  SELECT DISTINCT last_load_date::DATE AS load_date
  FROM load_tracker WHERE last_load_date IS NOT NULL
),
attributed AS (
  SELECT amount, (SELECT min(load_date) FROM loads WHERE load_date >= order_date) AS loaded_on
  FROM fact_orders
)
SELECT *, line_count / nullif(avg(line_count) OVER (
  ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS volume_ratio
FROM (
  SELECT load_date, count(loaded_on) AS line_count,
         coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
  FROM loads LEFT JOIN attributed ON load_date = loaded_on
  GROUP BY ALL
)
