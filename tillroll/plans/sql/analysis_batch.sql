SELECT 'top_products' AS report,
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id NULLS FIRST) AS row_no,
       product_id AS label,
       total_revenue AS amount
FROM $top_products
UNION ALL
SELECT 'top_products_by_region',
       row_number() OVER (ORDER BY region NULLS FIRST, sales_rank, product_id NULLS FIRST),
       product_id,
       total_sales
FROM $top_products_by_region
UNION ALL
SELECT 'monthly_growth', row_number() OVER (ORDER BY order_month), order_month::VARCHAR, growth_absolute
FROM $monthly_growth
UNION ALL
SELECT 'peak_month_by_category',
       row_number() OVER (ORDER BY peak_sales DESC NULLS LAST, category),
       category,
       peak_sales
FROM $peak_month_by_category
UNION ALL
SELECT 'profit_growth_by_sub_category',
       row_number() OVER (ORDER BY profit_growth_absolute DESC, sub_category NULLS FIRST),
       sub_category,
       profit_growth_absolute
FROM $profit_growth_by_sub_category
UNION ALL
SELECT 'weekday_seasonality',
       row_number() OVER (ORDER BY total_orders DESC, list_position((FROM $weekday_labels), day_name) NULLS FIRST),
       day_name,
       total_profit
FROM $weekday_seasonality
UNION ALL
SELECT 'ship_mode_performance',
       row_number() OVER (ORDER BY total_profit DESC NULLS LAST, ship_mode NULLS FIRST),
       ship_mode,
       total_profit
FROM $ship_mode_performance
UNION ALL
SELECT 'rfm_top_customers',
       row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST),
       customer_id::VARCHAR,
       total_spent
FROM $rfm_top_customers
