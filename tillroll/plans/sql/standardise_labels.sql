WITH variants AS $label_spelling_variants,
corrections AS (SELECT map(list(column_name || '=' || spelling), list(preferred)) AS usual FROM variants)
SELECT order_lines.* REPLACE (
           coalesce(usual['ship_mode=' || ship_mode], ship_mode) AS ship_mode,
           coalesce(usual['segment=' || segment], segment) AS segment,
           coalesce(usual['city=' || city], city) AS city,
           coalesce(usual['region=' || region], region) AS region,
           coalesce(usual['category=' || category], category) AS category,
           coalesce(usual['sub_category=' || sub_category], sub_category) AS sub_category,
           coalesce(usual['product_id=' || product_id], product_id) AS product_id
       )
FROM order_lines, corrections
