WITH order_lines AS (
    FROM $usable_changes
    QUALIFY message_id = max(message_id) OVER (PARTITION BY line_id, changed_at)
)
SELECT line_id,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY line_id ORDER BY changed_at) AS valid_to,
       message_id, order_date, product_id, discount, sale_price, profit
FROM $priced_lines
QUALIFY change_kind <> 'cancel'
