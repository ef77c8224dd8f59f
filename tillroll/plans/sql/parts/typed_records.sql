-- The raw records with markers as nulls, the date and the prices typed, and how the date was read.
WITH marked AS (
    SELECT record_id,
           CASE WHEN NOT list_contains((SELECT list(marker) FROM $null_markers), COLUMNS(* EXCLUDE (record_id)))
                THEN COLUMNS(* EXCLUDE (record_id)) END
    FROM raw_orders
), dated AS (
    SELECT *,
           ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number_text,
           CASE WHEN order_date SIMILAR TO '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}' AND order_date NOT LIKE '0000%'
                THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS strict_date,
           CASE WHEN order_date SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}' AND order_date NOT LIKE '%0000'
                THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS fallback_date
    FROM marked
)
SELECT * EXCLUDE (number_text, strict_date, fallback_date) REPLACE (
           coalesce(strict_date, fallback_date) AS order_date,
           if(list_price SIMILAR TO number_text, try_cast(list_price AS DECIMAL(12, 2)), NULL) AS list_price,
           if(discount_percent SIMILAR TO number_text, try_cast(discount_percent AS DECIMAL(5, 2)), NULL)
               AS discount_percent,
           if(cost_price SIMILAR TO number_text, try_cast(cost_price AS DECIMAL(12, 2)), NULL) AS cost_price),
       CASE WHEN dated.order_date IS NULL THEN 'missing'
            WHEN strict_date IS NOT NULL THEN 'strict'
            WHEN fallback_date IS NOT NULL THEN 'fallback'
            ELSE 'unreadable' END AS outcome
FROM dated
