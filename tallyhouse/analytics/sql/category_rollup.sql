SELECT (3 - bit_count(grouping(year, category, sub_category)))::INT AS level,
       year, category, sub_category, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(profit), 0)::DECIMAL(20, 2) AS profit,
       coalesce(sum(profit), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS margin
FROM (
  SELECT *, year(order_date)::INT AS year
  FROM fact_orders LEFT JOIN least_products USING (product_id)
)
GROUP BY ROLLUP (year, category, sub_category)
HAVING count(*) > 0
