WITH orders AS (
    SELECT order_id, segment, year(order_date) AS order_year,
           count(*) AS lines, coalesce(sum(sale_price), 0) AS amount
    FROM $priced_lines
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT segment,
       order_year,
       count(*) AS order_count,
       avg(lines) AS lines_per_order,
       avg(amount) AS mean_value,
       quantile_cont(amount::DOUBLE, 0.5) AS median_value,
       quantile_cont(amount::DOUBLE, 0.9) AS p90_value
FROM orders
GROUP BY ALL
