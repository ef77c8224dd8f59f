WITH dated AS (
    SELECT region, order_date, 1 AS lines FROM order_lines WHERE order_date IS NOT NULL
), blanks AS (
    SELECT region, unnest((SELECT list(order_date) FROM $order_days)), 0
    FROM (SELECT DISTINCT region FROM dated)
), days AS (
    SELECT region, order_date, sum(lines)::BIGINT AS line_count
    FROM (FROM dated UNION ALL FROM blanks)
    GROUP BY ALL
)
SELECT *,
       median(line_count) OVER (
           PARTITION BY region, dayofweek(order_date) ORDER BY order_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
       ) AS usual_count,
       CASE WHEN line_count > 2 * usual_count THEN 'high' WHEN line_count < usual_count / 2 THEN 'low' END AS anomaly
FROM days
QUALIFY usual_count >= 2 AND anomaly IS NOT NULL AND order_date >= min(order_date) OVER () + 56
