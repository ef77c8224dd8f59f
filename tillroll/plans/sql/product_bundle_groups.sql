WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM $basket_pairs
    WHERE 20 * orders_together >= greatest(orders_a, orders_b)
), reach AS (
    SELECT DISTINCT product_id, product_id AS reached FROM $baskets
    UNION
    SELECT reach.product_id, partner FROM reach JOIN links ON links.product_id = reached
)
SELECT product_id,
       min(reached) AS group_id,
       count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_id = reach.product_id) AS link_count
FROM reach
GROUP BY product_id
