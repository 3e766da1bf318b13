-- The facts that the next load appends.
SELECT h.order_id, h.order_date, h.customer_id, p.product_id, l.quantity, l.amount, l.profit
FROM keyed_headers h
JOIN raw_order_details l ON h.order_id IS NOT DISTINCT FROM l.order_id
JOIN (
  SELECT category, sub_category, min(product_id) AS product_id
  FROM (SELECT * FROM dim_products UNION ALL BY NAME SELECT * FROM added_products)
  GROUP BY ALL
) p ON [p.category, p.sub_category] IS NOT DISTINCT FROM [l.category, l.sub_category]
