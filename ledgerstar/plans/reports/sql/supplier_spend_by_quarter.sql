WITH documents AS (
    SELECT ct_numpayeur, year(as_time(do_date))::INTEGER AS annee, quarter(as_time(do_date))::INTEGER AS trimestre,
        int_expedit, as_amount(fnt_totalhtnet) AS net, as_amount(fnt_totalttc) AS gross,
        count(int_expedit) OVER (PARTITION BY ct_numpayeur, annee, trimestre, int_expedit) AS uses
    FROM purchase_documents
    WHERE bon_de_commande IS NOT NULL
),
sums AS (
    SELECT ct_numpayeur, annee, trimestre, count(*) AS document_count, total(net) AS total_ht,
        total(gross) AS total_ttc,
        first(int_expedit ORDER BY uses DESC, int_expedit) AS main_mode
    FROM documents
    GROUP BY ALL
)
SELECT * EXCLUDE (main_mode),
    total_ht::DOUBLE / nullif(sum(total_ht) OVER (PARTITION BY annee, trimestre), 0)::DOUBLE AS quarter_share, main_mode
FROM sums
