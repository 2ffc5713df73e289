-- Every raw row of the six tables, and why it is dropped.
SELECT 'f_docligne' AS table_name, row_no, reason FROM screened_lines WHERE extracted_at IS NULL
UNION ALL SELECT 'f_docentete', row_no, reason FROM screened_headers WHERE extracted_at IS NULL
UNION ALL SELECT 'f_article', row_no, reason FROM screened_articles
UNION ALL SELECT 'f_famille', row_no, reason FROM screened_families
UNION ALL SELECT 'f_comptet', row_no, reason FROM screened_accounts WHERE extracted_at IS NULL
UNION ALL SELECT 'f_artfourniss', row_no, reason FROM screened_catalogue
