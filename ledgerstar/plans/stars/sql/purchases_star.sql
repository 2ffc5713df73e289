SELECT coalesce(date_id, 1) AS date_id, coalesce(fournisseur_id, 1) AS fournisseur_id,
    coalesce(article_id, 1) AS article_id, coalesce(mode_id, 1) AS mode_id, do_ref, bon_de_commande, qte_fact,
    total_tva, total_ht, total_ttc, net_a_payer
FROM ordered_purchases
LEFT JOIN purchases_dim_date d ON date_achat = d.date_full AND d.date_id > 1
LEFT JOIN purchases_dim_supplier s ON code_fournisseur = s.ct_numpayeur AND s.fournisseur_id > 1
LEFT JOIN purchases_dim_article a ON code_article = a.ar_ref AND a.article_id > 1
LEFT JOIN purchases_dim_ship_mode m ON mode_expedition = m.libelle AND m.mode_id > 1
