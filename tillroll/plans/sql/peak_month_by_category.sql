SELECT category,
       year_month AS peak_month,
       monthly_sales AS peak_sales,
       monthly_profit AS peak_profit,
       order_count AS peak_orders,
       pct_of_category_total
FROM (SELECT DISTINCT ON (category) *
      FROM $category_month_shares
      ORDER BY monthly_sales DESC NULLS LAST, year_month NULLS FIRST)
ORDER BY peak_sales DESC NULLS LAST, category
