WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM $priced_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), sized AS (
    SELECT *, date_diff('month', cohort, order_date) AS month_offset,
           count(DISTINCT customer_id) OVER (PARTITION BY cohort) AS cohort_size
    FROM lines
)
SELECT strftime(cohort, '%Y%m') AS cohort_month,
       month_offset,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct,
       coalesce(sum(sale_price), 0)::DOUBLE AS month_sales,
       coalesce(sum(sum(sale_price)) OVER (PARTITION BY cohort ORDER BY month_offset), 0) / cohort_size
           AS cumulative_sales_per_customer
FROM sized
GROUP BY cohort, month_offset, cohort_size
