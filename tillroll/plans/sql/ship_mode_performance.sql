SELECT ship_mode,
       count(*) AS order_count,
       round(avg(sale_price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_sale,
       sum(profit)::DOUBLE AS total_profit,
       round((100 * sum(profit) / nullif(sum(sale_price), 0))::DECIMAL(38, 10), 1)::DOUBLE AS profit_margin_pct
FROM $priced_lines
GROUP BY ship_mode
ORDER BY sum(profit) DESC NULLS LAST, ship_mode NULLS FIRST
