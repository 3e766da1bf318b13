WITH cohorts AS (
  SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
  FROM purchases GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(amount)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM purchases JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
