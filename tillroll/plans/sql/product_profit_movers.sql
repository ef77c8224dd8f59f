WITH years AS (
    SELECT sub_category,
           product_id,
           coalesce(sum(profit) FILTER (year(order_date) = 2022), 0) AS base,
           coalesce(sum(profit) FILTER (year(order_date) = 2023), 0) AS compared
    FROM $priced_lines
    GROUP BY ALL
)
SELECT sub_category,
       product_id,
       base::DOUBLE AS profit_2022,
       compared::DOUBLE AS profit_2023,
       (compared - base)::DOUBLE AS profit_change,
       if(compared > base, 'up', 'down') AS direction,
       dense_rank() OVER (PARTITION BY sub_category, direction ORDER BY abs(compared - base) DESC) AS change_rank
FROM years
WHERE compared <> base
QUALIFY change_rank <= 5
