WITH sides AS (
    SELECT base_column, target_table, target_column, 'doc' AS side, 'f_docentete' AS table_name, header_row_no AS row_no
    FROM paired_row_numbers
    UNION ALL SELECT base_column, target_table, target_column, 'cmp', target_table, target_row_no
    FROM paired_row_numbers
)
SELECT base_column, target_table, target_column, side, column_name, count(*) AS row_count,
    (count(*) OVER (PARTITION BY base_column, target_table, target_column))::INTEGER AS column_count,
    count(*) - count(DISTINCT [value]) AS duplicate_count
FROM sides JOIN source_columns USING (table_name) LEFT JOIN staged_cells USING (table_name, row_no, column_name)
WHERE column_name != 'row_no' AND NOT (side = 'doc' AND column_name = base_column)
GROUP BY base_column, target_table, target_column, side, column_name
