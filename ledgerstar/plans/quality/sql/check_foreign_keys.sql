WITH declared (table_name, column_name, parent_table) AS (
    VALUES ('f_article', 'fa_codefamille', 'f_famille'), ('f_docligne', 'ar_ref', 'f_article'),
        ('f_docligne', 'ct_num', 'f_comptet'), ('f_docligne', 'af_reffourniss', 'f_artfourniss'),
        ('f_artfourniss', 'ar_ref', 'f_article')
),
children AS (
    SELECT table_name, row_no, column_name, parent_table, value AS key_value
    FROM staged_cells JOIN declared USING (table_name, column_name)
)
SELECT * FROM children c ANTI JOIN primary_key_values p ON c.parent_table = p.table_name AND c.key_value = p.key_value
