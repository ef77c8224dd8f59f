SELECT * FROM $top_products_by_region
