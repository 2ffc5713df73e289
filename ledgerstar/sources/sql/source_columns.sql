-- The columns of the six source tables, in their order.
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS column_no
FROM information_schema.columns
WHERE starts_with(table_name, 'f_')
