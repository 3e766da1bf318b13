WITH ids AS (
  SELECT product_id, any_value([category, sub_category]) AS product,
         count(DISTINCT [category, sub_category]) > 1 AS ambiguous
  FROM dim_products GROUP BY ALL
),
mapped AS (
  SELECT product_id, ambiguous,
         if(ambiguous, product_id, min(product_id) OVER (PARTITION BY product, ambiguous))
           AS surviving_id,
         (SELECT count(*) FROM fact_orders f WHERE f.product_id = ids.product_id) AS facts_before
  FROM ids
)
SELECT product_id, surviving_id,
       CASE WHEN ambiguous THEN 'ambiguous' WHEN product_id = surviving_id THEN 'kept'
            ELSE 'merged' END AS status,
       facts_before,
       if(product_id = surviving_id, sum(facts_before) OVER (PARTITION BY surviving_id), 0)::BIGINT
         AS facts_after
FROM mapped
