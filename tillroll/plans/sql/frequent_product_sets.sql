WITH RECURSIVE baskets AS $baskets,
total AS (SELECT count(DISTINCT order_id) AS orders FROM baskets),
holdings AS (
    SELECT order_id, [product_id] AS members FROM baskets
    UNION ALL
    SELECT order_id, list_append(members, product_id) AS larger
    FROM holdings JOIN baskets USING (order_id)
    WHERE product_id > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= (SELECT greatest(5, orders * 0.0001) FROM total)
)
SELECT members[1] AS product_1,
       members[2] AS product_2,
       members[3] AS product_3,
       members[4] AS product_4,
       len(members) AS set_size,
       count(*) AS order_count,
       count(*) / (SELECT orders FROM total) AS support
FROM holdings
WHERE len(members) > 1
GROUP BY members
