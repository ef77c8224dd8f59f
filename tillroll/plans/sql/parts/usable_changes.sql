-- The messages that say what happened to which line and when.
FROM order_feed
WHERE line_id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('new', 'amend', 'cancel')
