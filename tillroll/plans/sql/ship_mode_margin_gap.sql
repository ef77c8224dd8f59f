WITH expected AS (
    SELECT *, sale_price * (sum(profit) OVER product / sum(sale_price) OVER product) AS expected_profit
    FROM $priced_lines
    WHERE product_id IS NOT NULL AND sale_price > 0 AND profit IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
SELECT ship_mode,
       count(*) AS line_count,
       sum(sale_price)::DOUBLE AS total_sales,
       100 * sum(profit) / total_sales AS margin_pct,
       100 * fsum(expected_profit) / total_sales AS expected_margin_pct
FROM expected
GROUP BY ship_mode
