SELECT src_pos,
       coalesce(lenient_date,
                (SELECT lenient_date FROM lenient_dates WHERE lenient_date IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
                DATE '2018-01-01') AS order_date,
       lenient_date IS NULL AS imputed
FROM lenient_dates
