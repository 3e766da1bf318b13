-- The order headers in the delivered files.
SELECT file_id,
       fields[list_position(header, 'Order ID')] AS order_id,
       fields[list_position(header, 'Order Date')] AS order_date,
       fields[list_position(header, 'CustomerName')] AS customer_name,
       fields[list_position(header, 'State')] AS state,
       fields[list_position(header, 'City')] AS city
FROM delivered_records
WHERE feed = 'orders'
