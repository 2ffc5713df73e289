WITH stored AS (
    SELECT date_full, bon_de_commande, ct_numpayeur, do_ref, qte_fact, total_tva, total_ht, total_ttc, net_a_payer
    FROM etl_resume_after_stop
),
newest AS (
    SELECT * FROM purchase_header_versions
    WHERE extracted_at IS NOT NULL AND bon_de_commande IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bon_de_commande ORDER BY extracted_at DESC, row_no) = 1
),
openers AS (
    SELECT trimmed(do_piece) AS bon_de_commande, dl_qte FROM line_versions
    QUALIFY row_number() OVER (PARTITION BY bon_de_commande ORDER BY extracted_at IS NOT NULL, row_no) = 1
),
offered AS (
    SELECT coalesce(as_time(do_date), TIMESTAMP '1900-01-01') AS date_full, bon_de_commande,
        coalesce(ct_numpayeur, 'INC'), do_ref, as_number(dl_qte), as_number(fnt_montanttotaltaxes),
        as_number(fnt_totalhtnet), as_number(fnt_totalttc), as_number(fnt_netapayer)
    FROM newest LEFT JOIN openers USING (bon_de_commande)
)
SELECT *, 1 AS load_no FROM stored
UNION ALL SELECT *, 2 FROM offered ANTI JOIN stored USING (date_full, bon_de_commande)
