-- Every stored customer paired with its facts.
SELECT customer_id, customer_name, state, city,
       sum(profit)::DECIMAL(20, 2) AS total_profit, count(*) AS order_count
FROM dim_customers JOIN fact_orders USING (customer_id)
GROUP BY ALL
