SELECT * FROM order_lines
UNION ALL
SELECT * EXCLUDE (message_id, received_at, changed_at, change_kind)
FROM order_feed ANTI JOIN order_lines USING (line_id)
WHERE change_kind = 'new' AND line_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at, message_id) = 1
