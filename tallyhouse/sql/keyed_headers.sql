-- The next load's headers with their customer ids.
SELECT h.order_id, h.order_date, c.customer_id
FROM batch_headers h
JOIN (
  SELECT customer_name, state, city, min(customer_id) AS customer_id
  FROM (SELECT * FROM dim_customers UNION ALL BY NAME SELECT * FROM added_customers)
  GROUP BY ALL
) c ON [c.customer_name, c.state, c.city] IS NOT DISTINCT FROM [h.customer_name, h.state, h.city]
