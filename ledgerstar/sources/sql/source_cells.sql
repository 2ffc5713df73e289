-- Every non-null value of the six source tables, as text.
UNPIVOT (
    SELECT 'f_docligne' AS table_name, COLUMNS(*)::VARCHAR FROM f_docligne
    UNION ALL BY NAME SELECT 'f_docentete' AS table_name, COLUMNS(*)::VARCHAR FROM f_docentete
    UNION ALL BY NAME SELECT 'f_article' AS table_name, COLUMNS(*)::VARCHAR FROM f_article
    UNION ALL BY NAME SELECT 'f_famille' AS table_name, COLUMNS(*)::VARCHAR FROM f_famille
    UNION ALL BY NAME SELECT 'f_comptet' AS table_name, COLUMNS(*)::VARCHAR FROM f_comptet
    UNION ALL BY NAME SELECT 'f_artfourniss' AS table_name, COLUMNS(*)::VARCHAR FROM f_artfourniss
) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value
