SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS message_count,
       count(*) FILTER (message_id NOT IN (SELECT message_id FROM $usable_changes)) AS unusable_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count,
       count(*) FILTER (has_line AND (order_date IS NULL OR profit IS NULL)) AS incomplete_count,
       count(*) FILTER (has_line AND sale_price < 0) AS negative_sale_count,
       count(*) FILTER (has_line AND profit < 0) AS negative_profit_count
FROM (SELECT *, change_kind IN ('new', 'amend') AS has_line FROM $priced_feed)
GROUP BY hour_start
