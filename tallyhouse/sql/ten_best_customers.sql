-- The ten customers of greatest profit, unknown profits first.
SELECT customer_name, state, city, total_profit, order_count
FROM customer_profits
ORDER BY total_profit DESC NULLS FIRST, customer_name NULLS FIRST, state NULLS FIRST,
         city NULLS FIRST, customer_id
LIMIT 10
