WITH RECURSIVE items AS (
  SELECT DISTINCT order_id, product_id FROM fact_orders
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) AS n FROM items),
held (order_id, products) AS (
  SELECT DISTINCT order_id, []::BIGINT[] FROM items
  UNION ALL
  SELECT order_id, list_append(products, product_id)
  FROM held JOIN items USING (order_id)
  WHERE len(products) = 0 OR product_id > products[-1]
  QUALIFY count(*) OVER (PARTITION BY products, product_id)
            >= (SELECT greatest(5, (n + 499) // 500) FROM total)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM held
WHERE len(products) > 0
GROUP BY products
