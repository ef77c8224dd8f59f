WITH spellings AS (
    SELECT column_name, spelling, count(*) AS line_count
    FROM order_lines
         UNPIVOT (spelling FOR column_name IN (ship_mode, segment, city, region, category, sub_category, product_id))
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (alike ORDER BY line_count DESC, spelling) AS preferred
FROM spellings
WINDOW alike AS (PARTITION BY column_name, lower(trim(nfc_normalize(spelling), ' ')))
QUALIFY count(*) OVER alike > 1
