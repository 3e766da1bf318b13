SELECT src_pos, order_id, CASE
    WHEN order_id IS NULL THEN 'null_order_id'
    WHEN NOT EXISTS (SELECT 1 FROM raw_orders h WHERE h.order_id = l.order_id) THEN 'no_header'
    WHEN NOT EXISTS (SELECT 1 FROM dated_orders h
                     WHERE h.order_id = l.order_id AND order_date IS NOT NULL) THEN 'invalid_date'
    WHEN amount IS NULL OR profit IS NULL OR quantity IS NULL THEN 'null_measure'
    WHEN category IS NULL OR sub_category IS NULL THEN 'null_product'
    WHEN amount <= 0 THEN 'bad_amount'
    WHEN profit < -2 * amount THEN 'bad_profit'
    ELSE 'accepted'
  END AS outcome
FROM raw_order_details l
