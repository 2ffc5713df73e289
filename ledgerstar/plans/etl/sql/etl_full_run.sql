WITH facts AS (
    SELECT 'ventes' AS schema_name, coalesce(as_time(dl_datebl), TIMESTAMP '1900-01-01') AS dated,
        coalesce(ct_num, 'INC') AS account, coalesce(ar_ref, 'INC') AS article, value
    FROM first_lines
    UNION ALL
    SELECT 'achats', date_full, ct_numpayeur, ar_ref, try_cast(total_ht::VARCHAR AS DECIMAL(20, 6))
    FROM etl_resume_after_stop
)
SELECT schema_name, year(dated)::INTEGER AS annee, month(dated)::INTEGER AS mois, count(*) AS fact_rows,
    count(DISTINCT account) AS account_count, count(DISTINCT article) AS article_count, total(value) AS total_ht
FROM facts
GROUP BY ALL
