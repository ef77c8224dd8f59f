SELECT * EXCLUDE (list_price, discount_percent, cost_price)
FROM $priced_lines
