WITH tastes AS (
    SELECT customer_id, sub_category, max(order_date) AS last_day, coalesce(sum(sale_price), 0) AS spent
    FROM $priced_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id,
       max(last_day) AS last_order_date,
       (SELECT max(order_date) FROM order_lines) - max(last_day) AS days_inactive,
       sum(spent)::DOUBLE AS total_spent,
       first(sub_category ORDER BY spent DESC, sub_category) FILTER (sub_category IS NOT NULL)
           AS favourite_sub_category
FROM tastes
GROUP BY customer_id
QUALIFY row_number() OVER (ORDER BY sum(spent) DESC, customer_id) <= ceil(count(*) OVER () / 4)
    AND max(last_day) + 180 < (SELECT max(order_date) FROM order_lines)
