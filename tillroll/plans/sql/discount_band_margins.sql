SELECT sub_category,
       (5 * floor(discount_percent / 5))::BIGINT AS band_start,
       count(*) AS line_count,
       count(*) FILTER (profit < 0) AS loss_lines,
       sum(list_price - sale_price)::DOUBLE AS total_discount,
       sum(sale_price)::DOUBLE AS total_sales,
       sum(profit)::DOUBLE AS total_profit,
       100 * total_profit / nullif(total_sales, 0) AS margin_pct
FROM $priced_lines
WHERE profit IS NOT NULL
GROUP BY sub_category, band_start
