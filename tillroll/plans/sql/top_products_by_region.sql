SELECT region,
       product_id,
       sum(sale_price)::DOUBLE AS total_sales,
       sum(profit)::DOUBLE AS total_profit,
       count(*) AS order_count,
       dense_rank() OVER (PARTITION BY region ORDER BY sum(sale_price) DESC NULLS LAST) AS sales_rank
FROM $priced_lines
GROUP BY region, product_id
QUALIFY sales_rank <= 5
ORDER BY region NULLS FIRST, sales_rank, product_id NULLS FIRST
