SELECT *
FROM $rfm_all_customers
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST
LIMIT 20
