-- Each validly dated header with the daily run that first sees it and the watermark it meets.
SELECT src_pos, order_id, order_date, arrived_at::DATE + if(hour(arrived_at) < 2, 0, 1) AS run_date,
       greatest(DATE '1900-01-01', max(order_date) OVER (
         ORDER BY run_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
       )) AS watermark
FROM dated_orders
WHERE order_date IS NOT NULL
