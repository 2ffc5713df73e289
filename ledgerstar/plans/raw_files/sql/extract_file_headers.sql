WITH header_fields AS (
    SELECT *, count(DISTINCT file_id) OVER (PARTITION BY table_name) AS files FROM csv_fields WHERE record_no = 0
)
SELECT table_name, column_name, arg_min(column_no, file_id)::INTEGER AS column_no, count(*) AS file_count,
    count(*) = max(files) AS in_all_files
FROM header_fields
GROUP BY table_name, column_name
