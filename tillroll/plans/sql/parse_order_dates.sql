SELECT record_id, order_date, outcome
FROM $typed_records
