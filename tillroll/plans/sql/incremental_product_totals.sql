SELECT product_id,
       count(*) AS total_orders,
       sum(sale_price)::DOUBLE AS total_revenue,
       sum(profit)::DOUBLE AS total_profit
FROM $stream_merge_changes
GROUP BY product_id
