SELECT count(*) AS row_count,
       count(*) FILTER (sale_price < 0) AS negative_sale_rows,
       count(*) FILTER (profit < 0) AS negative_profit_rows,
       round((100 * negative_profit_rows / nullif(row_count, 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS negative_profit_pct,
       count(*) FILTER (outcome = 'fallback') AS fallback_date_rows,
       count(*) FILTER (outcome = 'unreadable') AS unreadable_date_rows
FROM $priced_records
