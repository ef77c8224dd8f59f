WITH order_lines AS MATERIALIZED $typed_records
SELECT * FROM $analysis_batch
