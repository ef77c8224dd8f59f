WITH order_lines AS $live_changes
SELECT customer_id,
       max(order_date) AS last_order_date,
       count(*) AS total_orders,
       sum(sale_price)::DOUBLE AS total_spent,
       sum(profit)::DOUBLE AS total_profit
FROM $priced_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
