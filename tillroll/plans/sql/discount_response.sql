WITH weeks AS (
    SELECT sub_category, date_trunc('week', order_date) AS week,
           round(avg(discount_percent), 12) AS x, ln(count(*)) AS y
    FROM order_lines
    WHERE sub_category IS NOT NULL AND order_date IS NOT NULL AND discount_percent >= 0 AND discount_percent < 100
    GROUP BY ALL
)
SELECT sub_category,
       count(*) AS week_count,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ^ 2, NULL) AS r_squared
FROM weeks
GROUP BY sub_category
HAVING week_count >= 10
