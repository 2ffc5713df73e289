SELECT bon_de_commande, coalesce(date_achat, TIMESTAMP '1900-01-01') AS date_full,
    coalesce(code_fournisseur, 'INC') AS ct_numpayeur, coalesce(code_article, 'INC') AS ar_ref,
    coalesce(code_expedit, 'INCONNU') AS code_expedit, do_ref, qte_fact, total_tva, total_ht, total_ttc, net_a_payer
FROM ordered_purchases LEFT JOIN purchases_dim_ship_mode m ON mode_expedition = m.libelle AND m.mode_id > 1
WHERE bon_de_commande IS NOT NULL
