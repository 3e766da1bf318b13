SELECT file_id, feed, len(records) AS records,
       len([1 FOR record IN records IF len(record) < len(header)]) AS short_records,
       len([1 FOR record IN records IF len(record) > len(header)]) AS long_records,
       len([name FOR name IN CASE feed
              WHEN 'orders' THEN ['Order ID', 'Order Date', 'CustomerName', 'State', 'City']
              WHEN 'details'
                THEN ['Order ID', 'Amount', 'Profit', 'Quantity', 'Category', 'Sub-Category']
              WHEN 'targets' THEN ['Month of Order Date', 'Category', 'Target']
              ELSE [] END
            IF list_position(header, name) IS NULL])::INT AS missing_columns,
       nullif(min(file_id) OVER (PARTITION BY feed, body), file_id) AS duplicate_of
FROM delivered_fields JOIN landing_files USING (file_id, feed)
