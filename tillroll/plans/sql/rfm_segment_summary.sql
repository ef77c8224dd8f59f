SELECT recency_quartile,
       frequency_quartile,
       monetary_quartile,
       count(*) AS customer_count,
       sum(total_orders)::BIGINT AS segment_orders,
       sum(total_spent)::DOUBLE AS segment_spent,
       sum(total_profit)::DOUBLE AS segment_profit,
       100 * segment_spent / (SELECT nullif(sum(sale_price), 0) FROM $priced_lines) AS spent_pct
FROM $scored_customers
GROUP BY recency_quartile, frequency_quartile, monetary_quartile
