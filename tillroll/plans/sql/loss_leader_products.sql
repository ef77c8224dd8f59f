WITH counted AS (
    FROM $priced_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND profit IS NOT NULL
), losses AS (
    SELECT order_id, product_id, count(*) AS lines, sum(profit) AS loss
    FROM counted
    WHERE list_price > 0 AND profit < 0
    GROUP BY ALL
), orders AS (
    SELECT *, (SELECT coalesce(sum(profit), 0)
               FROM counted
               WHERE counted.order_id = losses.order_id AND counted.product_id <> losses.product_id) AS other
    FROM losses
)
SELECT product_id,
       sum(lines)::BIGINT AS loss_lines,
       count(*) AS loss_orders,
       sum(loss)::DOUBLE AS loss_total,
       sum(other)::DOUBLE AS other_profit,
       sum(loss) + sum(other) > 0 AS pays_off
FROM orders
GROUP BY product_id
