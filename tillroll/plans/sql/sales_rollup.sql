SELECT (4 - bit_count(grouping(order_year, region, category, sub_category)))::BIGINT AS depth,
       order_year, region, category, sub_category,
       count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(sale_price)::DOUBLE AS total_sales,
       sum(profit)::DOUBLE AS total_profit,
       100 * total_profit / nullif(total_sales, 0) AS margin_pct
FROM (SELECT *, year(order_date) AS order_year FROM $priced_lines)
GROUP BY ROLLUP (order_year, region, category, sub_category)
HAVING count(*) > 0
