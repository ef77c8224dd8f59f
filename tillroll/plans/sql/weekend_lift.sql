WITH span AS (
    SELECT nullif(count(*) FILTER (isodow(order_date) > 5), 0) AS weekend_days,
           nullif(count(*) FILTER (isodow(order_date) <= 5), 0) AS other_days
    FROM $order_days
), rates AS (
    SELECT region,
           category,
           count(*) FILTER (weekend) / (SELECT weekend_days FROM span) AS weekend_lines_per_day,
           count(*) FILTER (NOT weekend) / (SELECT other_days FROM span) AS weekday_lines_per_day,
           coalesce(sum(sale_price) FILTER (weekend), 0) / (SELECT weekend_days FROM span)
               AS weekend_sales_per_day,
           coalesce(sum(sale_price) FILTER (NOT weekend), 0) / (SELECT other_days FROM span)
               AS weekday_sales_per_day
    FROM (SELECT *, isodow(order_date) > 5 AS weekend FROM $priced_lines WHERE order_date IS NOT NULL)
    GROUP BY region, category
)
SELECT *, weekend_sales_per_day / nullif(weekday_sales_per_day, 0) AS sales_lift
FROM rates
