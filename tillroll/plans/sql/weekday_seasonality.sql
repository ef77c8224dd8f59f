SELECT (FROM $weekday_labels)[dayofweek(order_date) + 1] AS day_name,
       count(*) AS total_orders,
       round(avg(sale_price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_sale,
       sum(profit)::DOUBLE AS total_profit
FROM $priced_lines
GROUP BY dayofweek(order_date)
ORDER BY total_orders DESC, dayofweek(order_date) NULLS FIRST
