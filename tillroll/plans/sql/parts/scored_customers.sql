-- Every customer's exact totals and quartiles.
SELECT customer_id,
       max(order_date) AS last_order_date,
       count(*) AS total_orders,
       sum(sale_price) AS total_spent,
       sum(profit) AS total_profit,
       ntile(4) OVER (ORDER BY max(order_date) DESC NULLS LAST, customer_id NULLS FIRST) AS recency_quartile,
       ntile(4) OVER (ORDER BY count(*), customer_id NULLS FIRST) AS frequency_quartile,
       ntile(4) OVER (ORDER BY sum(sale_price) NULLS FIRST, customer_id NULLS FIRST) AS monetary_quartile
FROM $priced_lines
GROUP BY customer_id
