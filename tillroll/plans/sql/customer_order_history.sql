WITH orders AS (
    SELECT customer_id, order_id, min(order_date) AS order_date, coalesce(sum(sale_price), 0) AS amount
    FROM $priced_lines
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_id
)
SELECT customer_id,
       order_id,
       order_date,
       amount::DOUBLE AS order_value,
       row_number() OVER in_turn AS order_no,
       order_date - lag(order_date) OVER in_turn AS days_since_previous,
       (sum(amount) OVER in_turn)::DOUBLE AS spent_to_date,
       count(*) OVER (PARTITION BY customer_id ORDER BY order_date
                      RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS orders_prior_365d
FROM orders
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY order_date, order_id)
