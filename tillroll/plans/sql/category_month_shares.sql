WITH months AS (
    SELECT category,
           strftime(order_date, '%Y%m') AS year_month,
           sum(sale_price) AS sales,
           sum(profit) AS profit,
           count(*) AS lines,
           sum(sum(sale_price)) OVER (PARTITION BY category) AS whole
    FROM $priced_lines
    WHERE category IS NOT NULL
    GROUP BY category, year_month
)
SELECT category,
       year_month,
       sales::DOUBLE AS monthly_sales,
       profit::DOUBLE AS monthly_profit,
       lines AS order_count,
       whole::DOUBLE AS category_total_sales,
       round((100 * sales / nullif(whole, 0))::DECIMAL(38, 10), 1)::DOUBLE AS pct_of_category_total
FROM months
