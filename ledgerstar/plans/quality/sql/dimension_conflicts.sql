WITH sources (table_name, key_column, key_value, attribute, value, row_no) AS (
    SELECT 'f_docligne', 'ar_ref', ar_ref, 'dl_design', dl_design, row_no FROM staged_lines
    UNION ALL SELECT 'f_article', 'ar_ref', ar_ref, 'fa_codefamille', fa_codefamille, row_no FROM staged_articles
    UNION ALL SELECT 'f_comptet', 'ct_num', ct_num, 'ct_intitule', ct_intitule, row_no FROM staged_accounts
    UNION ALL SELECT 'f_comptet', 'ct_numpayeur', ct_numpayeur, 'ct_intitule', ct_intitule, row_no FROM staged_accounts
),
counted AS (SELECT *, count(value) OVER (PARTITION BY table_name, key_column, key_value, value) AS n FROM sources)
SELECT table_name, key_column, key_value, attribute, count(*) AS row_count, count(DISTINCT value) AS variant_count,
    first(value ORDER BY row_no) AS first_value, first(value ORDER BY n DESC, row_no) AS commonest_value
FROM counted
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING variant_count > 1
