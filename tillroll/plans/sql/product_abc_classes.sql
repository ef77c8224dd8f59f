WITH products AS (
    SELECT product_id, sum(sale_price) AS revenue
    FROM $priced_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS through, sum(revenue) OVER () AS whole
    FROM products
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id,
       revenue::DOUBLE AS total_revenue,
       revenue_rank,
       100 * through / whole AS cumulative_pct,
       CASE WHEN 100 * (through - revenue) < 80 * whole THEN 'A'
            WHEN 100 * (through - revenue) < 95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
