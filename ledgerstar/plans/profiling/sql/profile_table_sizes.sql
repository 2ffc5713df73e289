WITH sizes AS (
    SELECT 'table' AS origin, table_name, raw_rows AS row_count FROM stage_all_tables
    UNION ALL
    SELECT 'files', table_name, count(*) FILTER (record_no > 0 AND column_no = 1) FROM csv_fields GROUP BY table_name
)
SELECT *,
    CASE
        WHEN row_count > 100 THEN '> 100 lignes'
        WHEN row_count > 10 THEN '> 10 lignes'
        WHEN row_count > 0 THEN '1–10 lignes'
        ELSE 'Vide'
    END AS size_class
FROM sizes
