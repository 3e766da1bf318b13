WITH items AS (
  SELECT *, count(*) OVER (PARTITION BY category, sub_category) AS holders
  FROM (
    SELECT DISTINCT order_id, category, sub_category FROM raw_order_details
    WHERE order_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
  )
)
SELECT a.category AS category_a, a.sub_category AS sub_category_a,
       b.category AS category_b, b.sub_category AS sub_category_b,
       count(*) AS baskets, count(*) / a.holders AS confidence,
       count(*) / a.holders * (SELECT count(DISTINCT order_id) FROM items) / b.holders AS lift
FROM items a JOIN items b USING (order_id)
WHERE a.category <> b.category OR a.sub_category <> b.sub_category
GROUP BY 1, 2, 3, 4, a.holders, b.holders
HAVING count(*) >= 5
