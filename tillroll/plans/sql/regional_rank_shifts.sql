WITH ranked AS (
    SELECT region, product_id, year(order_date) AS year, sum(sale_price) AS sales,
           dense_rank() OVER (PARTITION BY region, year(order_date) ORDER BY sum(sale_price) DESC) AS place
    FROM $priced_lines
    WHERE sale_price IS NOT NULL
    GROUP BY region, product_id, year(order_date)
)
SELECT region,
       product_id,
       (max(sales) FILTER (year = 2022))::DOUBLE AS sales_2022,
       (max(sales) FILTER (year = 2023))::DOUBLE AS sales_2023,
       max(place) FILTER (year = 2022) AS rank_2022,
       max(place) FILTER (year = 2023) AS rank_2023,
       CASE WHEN rank_2022 <= 5 AND rank_2023 <= 5 THEN 'stayed'
            WHEN rank_2023 <= 5 THEN 'entered'
            ELSE 'left' END AS movement
FROM ranked
GROUP BY region, product_id
HAVING rank_2022 <= 5 OR rank_2023 <= 5
