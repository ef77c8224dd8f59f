SELECT * REPLACE (total_spent::DOUBLE AS total_spent, total_profit::DOUBLE AS total_profit)
FROM $scored_customers
