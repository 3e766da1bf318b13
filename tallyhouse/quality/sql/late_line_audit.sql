SELECT src_pos, order_id, amount, arrived_at::DATE + if(hour(arrived_at) < 2, 0, 1) AS run_date,
       header_run_date
FROM raw_order_details
JOIN (
  SELECT order_id AS header_id, max(run_date) AS header_run_date
  FROM daily_runs WHERE order_date > watermark GROUP BY ALL
) ON order_id IS NOT DISTINCT FROM header_id
WHERE run_date > header_run_date
