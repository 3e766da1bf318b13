-- The headers that the next load takes in.
SELECT * FROM dated_orders WHERE order_date > (SELECT mark FROM load_watermark)
