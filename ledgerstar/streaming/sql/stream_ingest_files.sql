WITH sizes AS (
    SELECT file_id, max(column_no)::INTEGER AS column_count, max(record_no) AS record_count
    FROM csv_fields GROUP BY file_id
)
SELECT file_id, table_name, file_name,
    CASE
        WHEN lower(file_name) NOT LIKE '%.csv' THEN 'ignored'
        WHEN record_count IS NULL THEN 'unreadable'
        WHEN record_count = 0 THEN 'empty'
        ELSE 'loaded'
    END AS status,
    column_count, record_count
FROM raw_files LEFT JOIN sizes USING (file_id)
