WITH years AS (
    SELECT sub_category,
           coalesce(sum(profit) FILTER (year(order_date) = 2022), 0) AS base,
           coalesce(sum(profit) FILTER (year(order_date) = 2023), 0) AS compared,
           coalesce(sum(sale_price) FILTER (year(order_date) = 2022), 0)::DOUBLE AS sales_2022,
           coalesce(sum(sale_price) FILTER (year(order_date) = 2023), 0)::DOUBLE AS sales_2023
    FROM $priced_lines
    WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
    GROUP BY ALL
)
SELECT sub_category,
       base::DOUBLE AS profit_2022,
       compared::DOUBLE AS profit_2023,
       (compared - base)::DOUBLE AS profit_growth_absolute,
       round((100 * (compared - base) / nullif(abs(base), 0))::DECIMAL(38, 10), 1)::DOUBLE AS profit_growth_pct,
       sales_2022,
       sales_2023
FROM years
ORDER BY compared - base DESC, sub_category NULLS FIRST
