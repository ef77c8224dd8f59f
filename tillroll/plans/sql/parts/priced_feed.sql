-- The messages of the change feed with the exact amounts of their line.
WITH order_lines AS (FROM order_feed)
FROM $priced_lines
