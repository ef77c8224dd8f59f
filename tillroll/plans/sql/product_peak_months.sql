WITH months AS (
    SELECT product_id, year(order_date) AS order_year, month(order_date) AS month, sum(sale_price) AS sales
    FROM $priced_lines
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND sale_price IS NOT NULL
    GROUP BY ALL
)
SELECT product_id,
       order_year,
       count(*) AS active_months,
       first(month ORDER BY sales DESC, month) AS peak_month,
       max(sales)::DOUBLE AS peak_sales,
       sum(sales)::DOUBLE AS year_sales,
       100 * peak_sales / nullif(year_sales, 0) AS peak_share_pct
FROM months
GROUP BY product_id, order_year
