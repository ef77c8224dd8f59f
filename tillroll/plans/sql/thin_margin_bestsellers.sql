WITH products AS (
    SELECT category, product_id, sum(sale_price) AS revenue, sum(profit) AS gain,
           count(*) OVER own AS products,
           sum(sum(sale_price)) OVER own AS category_revenue,
           sum(sum(profit)) OVER own AS category_gain
    FROM $priced_lines
    WHERE category IS NOT NULL AND product_id IS NOT NULL AND profit IS NOT NULL
    GROUP BY category, product_id
    WINDOW own AS (PARTITION BY category)
)
SELECT category,
       product_id,
       revenue::DOUBLE AS total_revenue,
       gain::DOUBLE AS total_profit,
       100 * gain / revenue AS margin_pct,
       100 * category_gain / category_revenue AS category_margin_pct
FROM products
WHERE category_revenue > 0
  AND revenue * products > category_revenue
  AND gain * category_revenue < category_gain * revenue
