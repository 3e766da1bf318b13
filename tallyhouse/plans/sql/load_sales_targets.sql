WITH candidates AS (
  SELECT try_cast(regexp_extract(month_label, '[0-9]+') AS INT) AS month,
         (SELECT year(order_date)::INT FROM batch_headers
          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS year,
         category, target
  FROM raw_sales_targets
)
SELECT * FROM candidates c
ANTI JOIN fact_sales_targets s
  ON (c.month, c.year, c.category, c.target)
     IS NOT DISTINCT FROM (s.month, s.year, s.category, s.target)
WHERE year IS NOT NULL
