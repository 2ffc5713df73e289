WITH invoices AS (
    SELECT row_no, bon_de_commande, ct_numpayeur, upper(regexp_replace(do_ref, '[^A-Za-z0-9]', '', 'g')) AS invoice_ref,
        as_amount(fnt_totalttc) AS total_ttc, as_time(do_date) AS dated
    FROM purchase_documents
)
SELECT bon_de_commande, first(bon_de_commande) OVER copies AS original_piece, ct_numpayeur, invoice_ref, total_ttc,
    (dated::DATE - (first(dated) OVER copies)::DATE)::INTEGER AS days_after
FROM invoices
WHERE bon_de_commande IS NOT NULL AND ct_numpayeur IS NOT NULL AND invoice_ref != '' AND total_ttc IS NOT NULL
WINDOW copies AS (PARTITION BY ct_numpayeur, invoice_ref, total_ttc ORDER BY dated NULLS LAST, row_no)
QUALIFY row_number() OVER copies > 1
