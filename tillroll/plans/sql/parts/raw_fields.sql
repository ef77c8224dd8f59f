-- Every text field of the raw records as a row of its own.
SELECT record_id, column_name, field
FROM raw_orders UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
