SELECT order_id, min(order_date) AS order_date, count(*) AS line_count,
       sum(amount)::DECIMAL(20, 2) AS revenue, sum(profit)::DECIMAL(20, 2) AS profit,
       rank() OVER (ORDER BY sum(amount) DESC) AS revenue_rank
FROM clean_facts
GROUP BY order_id
