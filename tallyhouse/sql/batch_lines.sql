-- The lines of the headers that the next load takes in.
SELECT * FROM raw_order_details l
SEMI JOIN batch_headers h ON h.order_id IS NOT DISTINCT FROM l.order_id
