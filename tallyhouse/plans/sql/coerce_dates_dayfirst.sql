WITH stripped AS (SELECT src_pos, trim(order_date, E' \t\r\n') AS text FROM raw_orders),
timed AS (SELECT src_pos, if(text LIKE '%:%', text, text || ' 0:0:0') AS text FROM stripped),
parsed AS (
  SELECT src_pos, CASE
      WHEN text LIKE '%0000%' THEN NULL
      WHEN text SIMILAR TO '\d\d?[-/.]\d\d?[-/.]\d{4} \d\d?:\d\d?:\d\d?'
        THEN try_strptime(text, ['%d-%m-%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%d.%m.%Y %H:%M:%S'])
      WHEN text SIMILAR TO '\d{4}[-/]\d\d?[-/]\d\d? \d\d?:\d\d?:\d\d?'
        THEN try_strptime(text, ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S'])
    END AS order_ts
  FROM timed
)
SELECT *, coalesce(order_ts > (SELECT mark FROM load_watermark), false) AS is_new FROM parsed
