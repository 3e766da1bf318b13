SELECT * FROM monthly_report
