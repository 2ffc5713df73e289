WITH extracts AS (
    SELECT extracted_at,
        CASE WHEN extracted_at IS NULL THEN 1 WHEN extracted_at < '2025-03-01' THEN 2
            WHEN extracted_at >= '2025-05-01' THEN 3 ELSE 4 END AS load_no
    FROM (SELECT extracted_at FROM line_versions UNION SELECT extracted_at FROM purchase_header_versions)
),
offered AS (
    SELECT * FROM purchase_header_versions JOIN extracts USING (extracted_at)
    WHERE bon_de_commande IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_no, bon_de_commande ORDER BY extracted_at DESC, row_no) = 1
),
purchases AS (
    SELECT * FROM (
        SELECT 1 AS load_no, date_full, bon_de_commande, ct_numpayeur, total_ht FROM etl_resume_after_stop
        UNION ALL
        SELECT load_no, coalesce(as_time(do_date), TIMESTAMP '1900-01-01'), bon_de_commande,
            coalesce(ct_numpayeur, 'INC'), as_number(fnt_totalhtnet)
        FROM offered
    )
    QUALIFY load_no = min(load_no) OVER (PARTITION BY date_full, bon_de_commande)
),
facts AS (
    SELECT 'ventes' AS schema_name, load_no, coalesce(l.ct_num, 'INC') AS account_code,
        coalesce(dl_datebl, TIMESTAMP '1900-01-01') AS dated,
        if(account_code = 'INC', 'Inconnu', a.ct_intitule) AS customer_name, value
    FROM newest_lines l JOIN extracts e ON l.extracted_at IS NOT DISTINCT FROM e.extracted_at
    LEFT JOIN newest_accounts a ON l.ct_num = a.ct_num
    UNION ALL
    SELECT 'achats', load_no, ct_numpayeur, date_full, NULL, try_cast(total_ht::VARCHAR AS DECIMAL(20, 6))
    FROM purchases
)
SELECT schema_name, load_no, account_code, year(dated)::INTEGER AS annee, month(dated)::INTEGER AS mois,
    customer_name, count(*) AS fact_rows, total(value) AS total_ht
FROM facts
GROUP BY ALL
