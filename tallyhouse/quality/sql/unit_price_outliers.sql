WITH priced AS (
  SELECT order_id, order_date, product_id, quantity, amount,
         (((amount * 200)::BIGINT + quantity) // (2::BIGINT * quantity) * 0.01)::DECIMAL(10, 2)
           AS unit_price
  FROM fact_orders WHERE product_id IS NOT NULL AND amount > 0 AND quantity > 0
),
medians AS (
  SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
  FROM priced GROUP BY product_id
)
SELECT priced.*, median_price
FROM priced JOIN medians USING (product_id)
WHERE unit_price > 3 * median_price OR median_price > 3 * unit_price
