-- Each delivered file's trimmed header and its records, as lists of unquoted fields.
SELECT file_id, feed, [trim(name, E' \t\r\n') FOR name IN records[1]] AS header,
       records[2:] AS records
FROM (
  SELECT file_id, feed, [
    [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
     FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)]
    FOR record IN regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
  ] AS records
  FROM landing_files
)
