SELECT product_id,
       sum(sale_price)::DOUBLE AS total_revenue,
       count(*) AS total_orders,
       round(avg(sale_price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
       sum(profit)::DOUBLE AS total_profit,
       round((100 * sum(profit) / nullif(sum(sale_price), 0))::DECIMAL(38, 10), 1)::DOUBLE AS profit_margin_pct
FROM $priced_lines
GROUP BY product_id
ORDER BY sum(sale_price) DESC NULLS LAST, product_id NULLS FIRST
LIMIT 10
