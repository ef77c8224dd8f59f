WITH records AS $priced_records
SELECT record_id,
       column_name,
       if(field IS NULL OR field IN $null_markers, 'missing', 'unreadable') AS reason,
       field AS raw_value
FROM $raw_fields JOIN records USING (record_id)
WHERE (column_name = 'order_date' AND order_date IS NULL)
   OR (column_name = 'list_price' AND list_price IS NULL)
   OR (column_name = 'discount_percent' AND discount_percent IS NULL)
   OR (column_name = 'cost_price' AND cost_price IS NULL)
UNION ALL
SELECT record_id, 'sale_price', 'negative', NULL
FROM records
WHERE sale_price < 0
