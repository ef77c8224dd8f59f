SELECT column_name, field AS spelling, bool_or(field IN $null_markers) AS is_marker, count(*) AS record_count
FROM $raw_fields
WHERE strlen(field) = length(field) AND lower(trim(field, ' ')) IN (SELECT lower(marker) FROM $null_markers)
GROUP BY column_name, field
