-- The dates that the next load appends.
SELECT DISTINCT order_date AS date, month(order_date)::INT AS month, year(order_date)::INT AS year
FROM batch_headers
WHERE order_date NOT IN (SELECT date FROM dim_date)
