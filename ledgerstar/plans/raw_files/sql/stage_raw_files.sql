WITH cells AS (
    SELECT file_id, record_no, column_name, h.table_name, present(f.field) AS value, as_number(value) AS number
    FROM (SELECT DISTINCT file_id, record_no FROM csv_fields WHERE record_no > 0)
    JOIN (SELECT file_id, table_name, column_name FROM csv_fields WHERE record_no = 0) h USING (file_id)
    LEFT JOIN csv_fields f USING (file_id, record_no, column_name)
),
typed AS (
    SELECT *, bool_and(value IS NULL OR number IS NOT NULL) OVER (PARTITION BY file_id, column_name) AS is_numeric
    FROM cells
)
SELECT file_id, record_no, column_name, table_name, value
FROM typed
QUALIFY NOT bool_and(value IS NULL OR (is_numeric AND number = 0)) OVER (PARTITION BY file_id, record_no)
