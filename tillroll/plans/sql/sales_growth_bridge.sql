WITH products AS (
    SELECT category,
           product_id,
           count(*) FILTER (year(order_date) = 2022) AS n0,
           sum(sale_price) FILTER (year(order_date) = 2022) AS s0,
           count(*) FILTER (year(order_date) = 2023) AS n1,
           sum(sale_price) FILTER (year(order_date) = 2023) AS s1
    FROM $priced_lines
    WHERE year(order_date) IN (2022, 2023) AND sale_price IS NOT NULL
    GROUP BY ALL
)
SELECT category,
       coalesce(sum(s0), 0)::DOUBLE AS sales_2022,
       coalesce(sum(s1), 0)::DOUBLE AS sales_2023,
       coalesce(fsum((n1 - n0) * s0 / n0) FILTER (n0 > 0 AND n1 > 0), 0) AS volume_effect,
       coalesce(fsum(s1 - n1 * s0 / n0) FILTER (n0 > 0 AND n1 > 0), 0) AS price_effect,
       coalesce(sum(s1) FILTER (n0 = 0), 0)::DOUBLE AS new_effect,
       coalesce(sum(-s0) FILTER (n1 = 0), 0)::DOUBLE AS lost_effect
FROM products
GROUP BY category
