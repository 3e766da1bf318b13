-- The order lines in the delivered files.
SELECT * REPLACE (
  try_cast(if(amount SIMILAR TO '[+-]?\d+(\.\d+)?', amount, NULL) AS DECIMAL(10, 2)) AS amount,
  try_cast(if(profit SIMILAR TO '[+-]?\d+(\.\d+)?', profit, NULL) AS DECIMAL(10, 2)) AS profit,
  try_cast(if(quantity SIMILAR TO '[+-]?\d+(\.0+)?', quantity, NULL) AS INT) AS quantity)
FROM (
  SELECT file_id,
         fields[list_position(header, 'Order ID')] AS order_id,
         trim(fields[list_position(header, 'Amount')], ' ') AS amount,
         trim(fields[list_position(header, 'Profit')], ' ') AS profit,
         trim(fields[list_position(header, 'Quantity')], ' ') AS quantity,
         fields[list_position(header, 'Category')] AS category,
         fields[list_position(header, 'Sub-Category')] AS sub_category
  FROM delivered_records
  WHERE feed = 'details'
)
