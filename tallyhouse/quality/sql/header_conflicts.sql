WITH repeated AS (
  SELECT order_id, count(*) AS headers,
         count(DISTINCT (order_date, customer_name, state, city)) AS versions
  FROM dated_orders
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1
)
SELECT order_id, headers, versions, count(src_pos) AS line_count,
       (headers - 1) * count(src_pos) AS surplus_facts,
       ((headers - 1) * coalesce(sum(amount), 0))::DECIMAL(20, 2) AS surplus_amount
FROM repeated LEFT JOIN raw_order_details USING (order_id)
GROUP BY order_id, headers, versions
