-- All headers, with the date as the load reads it.
SELECT * REPLACE (
  CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}|\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?')
        AND order_date NOT LIKE '%0000%'
       THEN try_strptime(order_date, ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::DATE
  END AS order_date)
FROM raw_orders
