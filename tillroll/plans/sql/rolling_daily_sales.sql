WITH days AS (
    SELECT product_id, order_date, count(*) AS line_count, coalesce(sum(sale_price), 0) AS sales
    FROM $priced_lines
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT product_id,
       order_date,
       line_count,
       sales::DOUBLE AS day_sales,
       (sum(sales) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS sales_7d,
       (sum(sales) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS sales_28d,
       (sum(sales) OVER (PARTITION BY product_id, year(order_date) ORDER BY order_date))::DOUBLE AS sales_ytd
FROM days
WINDOW by_day AS (PARTITION BY product_id ORDER BY order_date)
