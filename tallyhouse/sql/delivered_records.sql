-- The accepted records of all delivered files, with missing values as nulls.
SELECT file_id, feed, header,
       [if(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, field)
        FOR field IN record] AS fields
FROM (SELECT file_id, feed, header, unnest(records) AS record FROM delivered_fields)
WHERE len(record) <= len(header)
