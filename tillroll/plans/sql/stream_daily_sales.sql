SELECT changed_at::DATE AS booking_date,
       region,
       count(*) AS line_count,
       coalesce(sum(sale_price), 0)::DOUBLE AS total_sales,
       coalesce(sum(profit), 0)::DOUBLE AS total_profit
FROM (SELECT DISTINCT * EXCLUDE (message_id, received_at) FROM $priced_feed)
WHERE change_kind = 'new' AND line_id IS NOT NULL AND changed_at IS NOT NULL
GROUP BY ALL
