WITH candidates AS (
    SELECT unnest(['ct_numpayeur', 'do_piece', 'do_ref']) AS base_column, table_name AS target_table,
        column_name AS target_column
    FROM source_columns
    WHERE table_name != 'f_docentete' AND column_name != 'row_no'
)
SELECT base_column, target_table, target_column, if(count(value) > 0, 'reussite', 'sin_interseccion') AS status,
    count(DISTINCT value) AS common_values, count(value) AS paired_rows
FROM candidates LEFT JOIN paired_row_numbers USING (base_column, target_table, target_column)
GROUP BY ALL
