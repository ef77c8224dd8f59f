SELECT line_id, order_date, year(order_date) AS order_year, month(order_date) AS order_month,
       region, product_id, discount, sale_price, profit
FROM $priced_lines
WHERE order_year IN (2022, 2023)
