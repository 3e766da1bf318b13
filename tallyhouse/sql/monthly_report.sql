-- Every listed date paired with its facts, by month.
SELECT year, month, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers, count(*) AS total_orders
FROM dim_date LEFT JOIN fact_orders ON date = order_date
GROUP BY ALL
