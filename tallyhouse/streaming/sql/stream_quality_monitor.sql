SELECT *, null_measures > 0 OR null_products > 0 AS critical
FROM (
  SELECT arrived_at::DATE AS arrival_date, count(*) AS line_count,
         count(*) FILTER (amount IS NULL OR profit IS NULL OR quantity IS NULL) AS null_measures,
         count(*) FILTER (category IS NULL OR sub_category IS NULL) AS null_products,
         count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM dim_products p
           WHERE p.category IS NOT DISTINCT FROM l.category
             AND p.sub_category IS NOT DISTINCT FROM l.sub_category)) AS unknown_products,
         count(*) FILTER (amount <= 0 OR profit < -2 * amount) AS rule_breaches
  FROM raw_order_details l
  GROUP BY 1
)
