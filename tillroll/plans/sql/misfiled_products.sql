WITH filed AS (
    SELECT product_id, category, lower(trim(nfc_normalize(category), ' ')) AS form,
           count(*) AS line_count, sum(sale_price)::DOUBLE AS total_sales
    FROM $priced_lines
    WHERE product_id IS NOT NULL AND category IS NOT NULL
    GROUP BY product_id, category
),
voted AS (SELECT *, sum(line_count) OVER (PARTITION BY product_id, form) AS votes FROM filed)
SELECT product_id, category, first_value(category) OVER usual_first AS usual_category, line_count, total_sales
FROM voted
WINDOW usual_first AS (PARTITION BY product_id ORDER BY votes DESC, form, line_count DESC, category)
QUALIFY form <> first_value(form) OVER usual_first
