SELECT src_pos, order_date AS strict_date, lenient_date
FROM dated_orders JOIN lenient_dates USING (src_pos)
