SELECT * FROM monthly_report ORDER BY year DESC, month DESC
