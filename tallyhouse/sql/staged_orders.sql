-- One clean fact per order.
SELECT * FROM clean_facts
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY order_date, amount DESC, profit DESC, quantity DESC NULLS LAST,
           product_id NULLS LAST, customer_id NULLS LAST) = 1
