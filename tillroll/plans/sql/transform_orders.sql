SELECT * EXCLUDE (list_price, discount_percent, cost_price, outcome)
FROM $priced_records
