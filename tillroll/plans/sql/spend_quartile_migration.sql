WITH years AS (
    SELECT customer_id, year(order_date) AS year, coalesce(sum(sale_price), 0) AS spent
    FROM $priced_lines
    WHERE customer_id IS NOT NULL AND year IN (2022, 2023)
    GROUP BY ALL
), scored AS (
    SELECT *, ntile(4) OVER (PARTITION BY year ORDER BY spent, customer_id) AS quartile FROM years
)
SELECT coalesce(base.quartile, 0) AS quartile_2022,
       coalesce(compared.quartile, 0) AS quartile_2023,
       count(*) AS customer_count,
       coalesce(sum(base.spent), 0)::DOUBLE AS spent_2022,
       coalesce(sum(compared.spent), 0)::DOUBLE AS spent_2023
FROM (FROM scored WHERE year = 2022) AS base
     FULL JOIN (FROM scored WHERE year = 2023) AS compared USING (customer_id)
GROUP BY ALL
