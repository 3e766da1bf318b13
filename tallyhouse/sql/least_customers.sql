-- One row per customer id.
SELECT * FROM dim_customers
QUALIFY row_number() OVER (
  PARTITION BY customer_id ORDER BY customer_name NULLS LAST, state NULLS LAST, city NULLS LAST) = 1
