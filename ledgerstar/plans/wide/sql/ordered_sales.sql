-- The wide sales table with each row's place in it.
SELECT dl_no, code_famille AS famille_client, l.ct_num AS code_client, ct_intitule AS raison_sociale,
    dl_piecebl AS num_bl, dl_datebl AS date_bl, NULL::VARCHAR AS condition_livraison, ac_refclient AS ref_cde_client,
    l.ar_ref AS code_article, code_famille, do_piece AS num_cde, dl_design AS designation, libelle_famille,
    libelle_sous_famille, dl_qte AS qte_fact, dl_prixunitaire AS prix_unitaire, dl_montantht AS tot_ht,
    year(do_date)::INTEGER AS annee, month(do_date)::INTEGER AS mois, NULL::VARCHAR AS responsable_dossier,
    NULL::VARCHAR AS representant, NULL::VARCHAR AS num_facture, NULL::TIMESTAMP AS date_facture,
    NULL::TIMESTAMP AS date_demandee_client, NULL::TIMESTAMP AS date_accusee, NULL::VARCHAR AS numero_plan,
    row_number() OVER (ORDER BY l.row_no, article_row_no, family_row_no, c.row_no) AS place
FROM stage_lines l
LEFT JOIN fill_missing_families a ON l.ar_ref = a.ar_ref
LEFT JOIN staged_accounts c ON l.ct_num = c.ct_num
