SELECT * FROM order_lines ANTI JOIN $usable_changes USING (line_id)
UNION ALL
SELECT * FROM $live_changes
