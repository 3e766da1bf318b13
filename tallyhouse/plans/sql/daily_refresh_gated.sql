WITH facts AS (SELECT * FROM fact_orders UNION ALL BY NAME SELECT * FROM added_facts),
products AS (SELECT * FROM dim_products UNION ALL BY NAME SELECT * FROM added_products)
SELECT *, null_measures + null_products + orphan_facts = 0 AS published
FROM (
  SELECT (SELECT count(*) FROM batch_headers) AS new_orders,
         count(*) AS fact_rows,
         count(*) FILTER (amount IS NULL OR profit IS NULL OR quantity IS NULL) AS null_measures,
         (SELECT count(*) FROM products
          WHERE category IS NULL OR sub_category IS NULL) AS null_products,
         (SELECT count(*) FROM facts ANTI JOIN products USING (product_id)) AS orphan_facts
  FROM facts
)
