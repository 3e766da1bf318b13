WITH ranked AS (
  SELECT date_trunc('month', order_date)::DATE AS month_start, category, sub_category,
         sum(amount)::DECIMAL(20, 2) AS revenue,
         (rank() OVER (PARTITION BY month_start ORDER BY sum(amount) DESC))::INT AS revenue_rank
  FROM fact_orders JOIN least_products USING (product_id)
  WHERE order_date IS NOT NULL AND amount IS NOT NULL
  GROUP BY month_start, category, sub_category
)
SELECT this.*, earlier.revenue_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
  ON earlier.month_start = this.month_start - INTERVAL 1 MONTH
 AND [earlier.category, earlier.sub_category]
     IS NOT DISTINCT FROM [this.category, this.sub_category]
WHERE this.revenue_rank <= 5
