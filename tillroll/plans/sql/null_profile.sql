SELECT column_name, count(*) AS null_count
FROM $raw_fields
WHERE field IS NULL OR field IN $null_markers
GROUP BY column_name
