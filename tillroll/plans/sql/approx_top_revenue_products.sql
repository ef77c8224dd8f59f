SELECT product_id,
       sum(sale_price)::DOUBLE AS estimated_revenue,
       (sum(sum(sale_price)) OVER ())::DOUBLE AS all_revenue
FROM $priced_lines
WHERE product_id IS NOT NULL AND sale_price > 0
GROUP BY product_id
QUALIFY 500 * sum(sale_price) >= sum(sum(sale_price)) OVER ()
