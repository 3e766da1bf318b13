SELECT state, city, customer_name, sum(profit)::DECIMAL(20, 2) AS total_profit,
       count(*) AS line_count,
       (rank() OVER (PARTITION BY state ORDER BY sum(profit) DESC))::INT AS profit_rank
FROM fact_orders JOIN least_customers USING (customer_id)
WHERE profit IS NOT NULL
GROUP BY state, city, customer_name
QUALIFY profit_rank <= 10
