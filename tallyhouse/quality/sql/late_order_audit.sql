SELECT * FROM daily_runs WHERE order_date <= watermark
