SELECT h.src_pos AS header_pos, l.src_pos AS line_pos,
       coalesce(h.order_id, l.order_id) AS order_id, amount,
       CASE WHEN l.src_pos IS NULL THEN 'header_only'
            WHEN h.src_pos IS NULL THEN 'line_only' ELSE 'matched' END AS status
FROM raw_orders h
FULL JOIN raw_order_details l
  ON h.order_id = l.order_id
 AND l.arrived_at BETWEEN h.arrived_at - INTERVAL 24 HOURS AND h.arrived_at + INTERVAL 24 HOURS
