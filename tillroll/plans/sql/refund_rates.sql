SELECT sub_category, year(order_date) AS order_year,
       count(*) FILTER (list_price > 0) AS sold_lines,
       count(*) FILTER (list_price < 0) AS refund_lines,
       coalesce(sum(sale_price) FILTER (list_price > 0), 0)::DOUBLE AS gross_sales,
       coalesce(sum(-sale_price) FILTER (list_price < 0), 0)::DOUBLE AS refunds,
       100 * refunds / nullif(gross_sales, 0) AS refund_pct
FROM $priced_lines
WHERE sale_price IS NOT NULL
GROUP BY sub_category, order_year
