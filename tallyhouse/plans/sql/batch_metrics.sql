SELECT count(*) AS source_orders,
       count(*) FILTER (order_date IS NULL) AS invalid_dates,
       count(*) FILTER (order_date <= (SELECT mark FROM load_watermark)) AS old_orders,
       (SELECT count(*) FROM batch_headers) AS new_orders,
       (SELECT count(*) FROM batch_lines) AS new_lines,
       (SELECT count(*) FROM batch_headers h
        JOIN raw_order_details l ON h.order_id IS NOT DISTINCT FROM l.order_id) AS new_facts,
       (SELECT count(*) FROM added_customers) AS new_customers,
       (SELECT count(*) FROM added_products) AS new_products
FROM dated_orders
