SELECT *, CASE
    WHEN amount IS NULL OR profit IS NULL OR quantity IS NULL THEN 'null_measure'
    ELSE 'no_product'
  END AS reason
FROM fact_orders f
WHERE reason = 'null_measure'
   OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id)
