-- Every non-null value of the six staged tables as text, with its row.
SELECT * REPLACE (row_no::BIGINT AS row_no) FROM (
    UNPIVOT (
        SELECT 'f_docligne' AS table_name, COLUMNS(*)::VARCHAR FROM staged_lines
        UNION ALL BY NAME SELECT 'f_docentete' AS table_name, COLUMNS(*)::VARCHAR FROM staged_headers
        UNION ALL BY NAME SELECT 'f_article' AS table_name, COLUMNS(*)::VARCHAR FROM staged_articles
        UNION ALL BY NAME SELECT 'f_famille' AS table_name, COLUMNS(*)::VARCHAR FROM staged_families
        UNION ALL BY NAME SELECT 'f_comptet' AS table_name, COLUMNS(*)::VARCHAR FROM staged_accounts
        UNION ALL BY NAME SELECT 'f_artfourniss' AS table_name, COLUMNS(*)::VARCHAR FROM stage_supplier_articles
    ) ON COLUMNS(* EXCLUDE (table_name, row_no)) INTO NAME column_name VALUE value
)
