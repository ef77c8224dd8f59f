SELECT DISTINCT * EXCLUDE (message_id, received_at)
FROM order_feed
