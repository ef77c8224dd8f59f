WITH fields AS (
    SELECT line_id, column_name, count(DISTINCT [field]) > 1 AS differs
    FROM (SELECT line_id, COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM order_lines)
         UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (line_id))))
    GROUP BY line_id, column_name
), differences AS (
    SELECT line_id,
           string_agg(column_name, ',' ORDER BY list_position(
               ['order_id', 'order_date', 'ship_mode', 'segment', 'city', 'postal_code', 'region', 'category',
                'sub_category', 'product_id', 'customer_id', 'note', 'list_price', 'discount_percent',
                'cost_price'], column_name)) FILTER (differs) AS names
    FROM fields
    GROUP BY line_id
)
SELECT line_id, count(*) AS copies, count(DISTINCT line) AS variants, coalesce(names, '') AS differing_columns
FROM order_lines AS line JOIN differences USING (line_id)
GROUP BY line_id, names
HAVING copies > 1
