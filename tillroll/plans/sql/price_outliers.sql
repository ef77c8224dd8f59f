WITH priced AS (
    SELECT line_id, product_id, list_price,
           median(list_price::DECIMAL(16, 3)) OVER (PARTITION BY product_id) AS middle
    FROM order_lines
    WHERE product_id IS NOT NULL AND list_price > 0
)
SELECT line_id, product_id, list_price, middle::DOUBLE AS median_price
FROM priced
WHERE list_price > 3 * middle OR 3 * list_price < middle
