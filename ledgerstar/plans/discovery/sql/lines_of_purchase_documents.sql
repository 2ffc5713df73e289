WITH numbered AS (SELECT *, trimmed(do_piece) AS bon_de_commande FROM stage_lines)
SELECT row_no, bon_de_commande, row_number() OVER (PARTITION BY bon_de_commande ORDER BY row_no) AS line_no, dl_no,
    ar_ref, dl_design, dl_qte, dl_montantht
FROM numbered SEMI JOIN purchase_documents USING (bon_de_commande)
