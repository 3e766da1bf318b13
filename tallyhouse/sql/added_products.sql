-- The products that the next load appends.
SELECT (SELECT coalesce(max(product_id), 0) FROM dim_products)
         + row_number() OVER (ORDER BY min(src_pos)) AS product_id,
       category, sub_category
FROM batch_lines l
ANTI JOIN dim_products p
  ON [p.category, p.sub_category] IS NOT DISTINCT FROM [l.category, l.sub_category]
GROUP BY category, sub_category
