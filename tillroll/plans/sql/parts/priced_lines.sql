-- The typed lines with their exact amounts.
SELECT *,
       list_price::DECIMAL(20, 2) * discount_percent * 0.01 AS discount,
       list_price - discount AS sale_price,
       sale_price - cost_price AS profit
FROM order_lines
