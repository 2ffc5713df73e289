-- For every candidate join: the n-th header of a value with the n-th target row of that value.
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name, value ORDER BY row_no) AS turn FROM staged_cells
)
SELECT b.column_name AS base_column, t.table_name AS target_table, t.column_name AS target_column, value,
    b.row_no AS header_row_no, t.row_no AS target_row_no
FROM turns b JOIN turns t USING (value, turn)
WHERE b.table_name = 'f_docentete' AND b.column_name IN ('ct_numpayeur', 'do_piece', 'do_ref')
    AND t.table_name != 'f_docentete'
