WITH months AS (
    SELECT month(order_date) AS order_month,
           coalesce(sum(sale_price) FILTER (year(order_date) = 2022), 0) AS base,
           coalesce(sum(sale_price) FILTER (year(order_date) = 2023), 0) AS compared
    FROM $priced_lines
    WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
    GROUP BY ALL
)
SELECT order_month,
       base::DOUBLE AS sales_2022,
       compared::DOUBLE AS sales_2023,
       (compared - base)::DOUBLE AS growth_absolute,
       round((100 * (compared - base) / nullif(base, 0))::DECIMAL(38, 10), 1)::DOUBLE AS growth_pct
FROM months
ORDER BY order_month
