WITH facts AS (
    SELECT 'ventes' AS schema_name, date_cle AS dated, code_client AS account, montant_ht AS amount
    FROM upsert_sales_fact
    UNION ALL SELECT 'achats', date_full, ct_numpayeur, total_ht FROM append_purchases_fact
),
updated AS (
    SELECT schema_name, year(dated)::INTEGER AS annee, month(dated)::INTEGER AS mois, count(*) AS fact_rows,
        count(DISTINCT account) AS account_count, total(value) AS total_ht
    FROM (SELECT *, try_cast(amount::VARCHAR AS DECIMAL(20, 6)) AS value FROM facts)
    GROUP BY ALL
)
SELECT unnest(['loaded', 'restored']) AS phase, * EXCLUDE (article_count) FROM etl_full_run
UNION ALL SELECT unnest(['updated', 'compacted']), * FROM updated
