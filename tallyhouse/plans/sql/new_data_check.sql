SELECT (SELECT mark FROM load_watermark) AS watermark, count(*) AS new_orders,
       count(*) > 0 AS has_new_data, max(order_date) AS next_watermark
FROM batch_headers
