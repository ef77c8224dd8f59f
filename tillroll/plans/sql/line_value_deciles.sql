SELECT decile,
       count(*) AS line_count,
       min(sale_price)::DOUBLE AS min_sale,
       max(sale_price)::DOUBLE AS max_sale,
       sum(sale_price)::DOUBLE AS total_sales,
       sum(profit)::DOUBLE AS total_profit,
       100 * total_sales / nullif(sum(sum(sale_price)) OVER (), 0) AS sales_pct
FROM (SELECT *, ntile(10) OVER (ORDER BY sale_price, profit NULLS FIRST) AS decile
      FROM $priced_lines
      WHERE sale_price IS NOT NULL)
GROUP BY decile
