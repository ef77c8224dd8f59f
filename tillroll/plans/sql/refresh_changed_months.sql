WITH merged AS $merge_order_changes,
states AS (
    SELECT 'before' AS state, order_date, sale_price FROM $priced_lines
    UNION ALL
    SELECT 'after', order_date, sale_price FROM (WITH order_lines AS (FROM merged) FROM $priced_lines)
    UNION ALL
    SELECT 'touched', order_date, NULL FROM order_lines SEMI JOIN $usable_changes USING (line_id)
    UNION ALL
    SELECT 'touched', order_date, NULL FROM $live_changes
)
SELECT strftime(order_date, '%Y%m') AS year_month,
       count(*) FILTER (state = 'before') AS lines_before,
       count(*) FILTER (state = 'after') AS lines_after,
       coalesce(sum(sale_price) FILTER (state = 'before'), 0)::DOUBLE AS sales_before,
       coalesce(sum(sale_price) FILTER (state = 'after'), 0)::DOUBLE AS sales_after
FROM states
GROUP BY year_month
HAVING bool_or(state = 'touched')
