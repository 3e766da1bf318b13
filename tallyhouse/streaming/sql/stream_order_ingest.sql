SELECT src_pos, order_id, order_date,
       CASE WHEN order_date IS NULL THEN 'invalid'
            WHEN order_date > (SELECT mark FROM load_watermark) THEN 'new' ELSE 'old' END AS route
FROM dated_orders
