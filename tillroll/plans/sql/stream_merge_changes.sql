WITH merged AS $merge_order_changes
SELECT * FROM (WITH order_lines AS (FROM merged) FROM $load_orders_replace)
