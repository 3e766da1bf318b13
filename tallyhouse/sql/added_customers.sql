-- The customers that the next load appends.
SELECT (SELECT coalesce(max(customer_id), 0) FROM dim_customers)
         + row_number() OVER (ORDER BY min(src_pos)) AS customer_id,
       customer_name, state, city
FROM batch_headers h
ANTI JOIN dim_customers c
  ON [c.customer_name, c.state, c.city] IS NOT DISTINCT FROM [h.customer_name, h.state, h.city]
GROUP BY customer_name, state, city
