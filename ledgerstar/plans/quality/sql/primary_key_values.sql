-- The declared primary key of every staged row.
SELECT 'f_famille' AS table_name, row_no, 'fa_codefamille' AS column_name, fa_codefamille AS key_value
FROM staged_families
UNION ALL SELECT 'f_article', row_no, 'ar_ref', ar_ref FROM staged_articles
UNION ALL SELECT 'f_comptet', row_no, 'ct_num', ct_num FROM staged_accounts
UNION ALL SELECT 'f_docligne', row_no, 'dl_no', dl_no::VARCHAR FROM staged_lines
UNION ALL SELECT 'f_artfourniss', row_no, 'af_reffourniss', af_reffourniss FROM stage_supplier_articles
