WITH prices AS (
    SELECT product_id, order_date, list_price, count(*) AS lines
    FROM order_lines
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND list_price > 0
    GROUP BY ALL
), days AS (
    SELECT product_id, order_date, first(list_price ORDER BY lines DESC, list_price) AS price, sum(lines) AS total
    FROM prices
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY order_date) AS run
    FROM days
)
SELECT product_id,
       min(order_date) AS first_date,
       max(order_date) AS last_date,
       price AS list_price,
       sum(total)::BIGINT AS line_count,
       lag(price) OVER (PARTITION BY product_id ORDER BY min(order_date)) AS previous_price
FROM runs
GROUP BY product_id, price, run
