-- Each header's date in any of the declared forms.
SELECT src_pos, (CASE
    WHEN text LIKE '%0000%' THEN NULL
    WHEN text SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(text, '%d-%m-%Y')
    WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(text, ['%d/%m/%Y', '%m/%d/%Y'])
    WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(text, '%Y-%m-%d')
    WHEN text SIMILAR TO '[A-Za-z]+-\d\d' THEN try_strptime(text, ['%b-%y', '%B-%y'])
    WHEN text SIMILAR TO '[A-Za-z]{3} \d{4}' THEN try_strptime(text, '%b %Y')
    WHEN text SIMILAR TO '\d\d? [A-Za-z]+ \d{4}' THEN try_strptime(text, ['%d %b %Y', '%d %B %Y'])
    WHEN text SIMILAR TO '[A-Za-z]{3} \d\d?, \d{4}' THEN try_strptime(text, '%b %d, %Y')
    WHEN text SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(text, '%Y/%m/%d')
    WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'
      THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
  END)::DATE AS lenient_date
FROM (SELECT src_pos, trim(order_date, E' \t\r\n') AS text FROM raw_orders)
