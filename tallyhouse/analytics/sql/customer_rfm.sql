WITH profiles AS (
  SELECT customer_id,
         ((SELECT max(order_date) FROM purchases) - max(order_date))::INT AS recency_days,
         count(DISTINCT order_id) AS order_count, sum(amount)::DECIMAL(20, 2) AS revenue
  FROM purchases GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM profiles
