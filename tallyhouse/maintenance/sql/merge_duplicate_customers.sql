WITH ids AS (
  SELECT customer_id, any_value([customer_name, state, city]) AS customer,
         count(DISTINCT [customer_name, state, city]) > 1 AS ambiguous
  FROM dim_customers GROUP BY ALL
),
mapped AS (
  SELECT customer_id, ambiguous,
         if(ambiguous, customer_id, min(customer_id) OVER (PARTITION BY customer, ambiguous))
           AS surviving_id,
         (SELECT count(*) FROM fact_orders f WHERE f.customer_id = ids.customer_id) AS facts_before
  FROM ids
)
SELECT customer_id, surviving_id,
       CASE WHEN ambiguous THEN 'ambiguous' WHEN customer_id = surviving_id THEN 'kept'
            ELSE 'merged' END AS status,
       facts_before,
       if(customer_id = surviving_id, sum(facts_before) OVER (PARTITION BY surviving_id), 0)::BIGINT
         AS facts_after
FROM mapped
