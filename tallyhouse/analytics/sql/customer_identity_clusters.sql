WITH RECURSIVE named AS (
  SELECT customer_id, state, city,
         string_split(regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g'), '')
           AS letters
  FROM dim_customers WHERE trim(customer_name, ' ') <> ''
),
compared AS (
  SELECT a.customer_id AS a_id, b.customer_id AS b_id, a.letters AS a, b.letters AS b,
         list_position([pair[1] IS DISTINCT FROM pair[2]
                        FOR pair IN list_zip(a.letters, b.letters)], true) AS differs_at
  FROM named a JOIN named b USING (state, city)
  WHERE abs(len(a.letters) - len(b.letters)) <= 1
),
links AS MATERIALIZED (
  SELECT a_id, b_id FROM compared
  WHERE differs_at IS NULL
     OR a[differs_at + 1:] IN (b[differs_at + 1:], b[differs_at:])
     OR a[differs_at:] = b[differs_at + 1:]
),
reached (customer_id, other) AS (
  SELECT customer_id, customer_id FROM dim_customers
  UNION
  SELECT customer_id, b_id FROM reached JOIN links ON other = a_id
)
SELECT customer_id, min(other) AS cluster_id,
       count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached
GROUP BY customer_id
