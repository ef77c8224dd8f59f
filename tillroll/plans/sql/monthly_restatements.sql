-- Rebuilds the whole table as it stood before the feed and at the end of each of the feed's months.
WITH changes AS (SELECT *, strftime(changed_at, '%Y%m') AS made_in FROM $usable_changes),
month_ends AS (SELECT made_in AS change_month FROM changes UNION SELECT ''),
latest AS (
    FROM month_ends JOIN changes ON made_in <= change_month
    QUALIFY row_number() OVER (PARTITION BY change_month, line_id ORDER BY changed_at DESC, message_id DESC) = 1
),
states AS (
    FROM (FROM month_ends, order_lines) AS stored ANTI JOIN latest USING (change_month, line_id)
    UNION ALL BY NAME
    FROM latest WHERE change_kind <> 'cancel'
),
totals AS (
    SELECT strftime(order_date, '%Y%m') AS year_month, change_month AS state,
           count(*) AS lines, sum(sale_price) AS sales
    FROM (WITH order_lines AS (FROM states) FROM $priced_lines)
    GROUP BY ALL
),
standings AS (
    SELECT year_month, change_month,
           coalesce(sum(lines) FILTER (state = change_month), 0)::BIGINT AS lines,
           coalesce(sum(sales) FILTER (state = change_month), 0) AS sales
    FROM totals, month_ends
    GROUP BY ALL
)
SELECT year_month, change_month,
       lines - lag(lines) OVER in_turn AS line_change,
       (sales - lag(sales) OVER in_turn)::DOUBLE AS sales_change,
       lines AS line_count,
       sales::DOUBLE AS total_sales
FROM standings
WINDOW in_turn AS (PARTITION BY year_month ORDER BY change_month)
QUALIFY line_change <> 0 OR sales_change <> 0
