-- The typed raw records with their exact amounts.
WITH order_lines AS $typed_records
FROM $priced_lines
