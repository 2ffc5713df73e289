-- Every column of every table, with the table's size.
SELECT *
FROM (
    SELECT 'table' AS origin, table_name, column_name FROM source_columns WHERE column_name != 'row_no'
    UNION ALL SELECT 'files', table_name, column_name FROM extract_file_headers
) JOIN profile_table_sizes USING (origin, table_name)
