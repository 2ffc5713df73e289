SELECT dl_no, as_integer(do_piece) AS num_cde, dl_datebl AS date_bl, dl_piecebl AS num_bl, dl_qte AS qte_vendue,
    dl_prixunitaire AS prix_unitaire, dl_montantht AS montant_ht, coalesce(ct_num, 'INC') AS code_client,
    coalesce(ar_ref, 'INC') AS code_article, coalesce(dl_datebl, TIMESTAMP '1900-01-01') AS date_cle
FROM newest_lines
