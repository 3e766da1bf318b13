SELECT 'orders' AS feed, src_pos, order_id, order_date FROM batch_headers
UNION ALL SELECT 'details', src_pos, order_id, NULL FROM batch_lines
UNION ALL SELECT 'targets', src_pos, NULL, NULL FROM raw_sales_targets
