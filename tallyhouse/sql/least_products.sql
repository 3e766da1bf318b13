-- One row per product id.
SELECT * FROM dim_products
QUALIFY row_number() OVER (
  PARTITION BY product_id ORDER BY category NULLS LAST, sub_category NULLS LAST) = 1
