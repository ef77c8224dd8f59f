SELECT count(*) AS row_count,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       coalesce(sum(sale_price), 0)::DOUBLE AS total_sales,
       coalesce(sum(profit), 0)::DOUBLE AS total_profit,
       round((100 * total_profit / nullif(total_sales, 0))::DECIMAL(38, 10), 1)::DOUBLE AS profit_margin_pct
FROM $priced_records
