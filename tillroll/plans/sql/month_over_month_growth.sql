WITH sold AS (
    SELECT sub_category, strftime(order_date, '%Y%m') AS year_month, sum(sale_price) AS sales
    FROM $priced_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), blanks AS (
    SELECT sub_category, unnest((SELECT list(DISTINCT strftime(order_date, '%Y%m')) FROM $order_days)), 0
    FROM (SELECT DISTINCT sub_category FROM sold)
), months AS (
    SELECT sub_category, year_month, sum(sales)::DOUBLE AS monthly_sales
    FROM (FROM sold UNION ALL FROM blanks)
    GROUP BY ALL
)
SELECT *,
       lag(monthly_sales, 1) OVER by_month AS previous_sales,
       lag(monthly_sales, 12) OVER by_month AS year_ago_sales,
       100 * (monthly_sales - previous_sales) / nullif(abs(previous_sales), 0) AS mom_pct,
       100 * (monthly_sales - year_ago_sales) / nullif(abs(year_ago_sales), 0) AS yoy_pct
FROM months
WINDOW by_month AS (PARTITION BY sub_category ORDER BY year_month)
