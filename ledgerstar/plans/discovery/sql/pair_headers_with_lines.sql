WITH h AS (SELECT *, row_number() OVER (PARTITION BY ct_numpayeur ORDER BY row_no) AS turn FROM stage_headers),
l AS (SELECT *, row_number() OVER (PARTITION BY ct_num ORDER BY row_no) AS turn FROM stage_lines)
SELECT ct_num, h.row_no AS row_no_doc, h.do_domaine AS do_domaine_doc, h.do_type AS do_type_doc,
    h.do_piece AS do_piece_doc, h.do_ref AS do_ref_doc, h.do_date AS do_date_doc, do_datelivr, int_catcompta,
    int_expedit, fnt_totalht, fnt_totalhtnet, fnt_montanttotaltaxes, fnt_totalttc, fnt_netapayer,
    l.row_no AS row_no_cmp, dl_no, l.do_domaine AS do_domaine_cmp, l.do_type AS do_type_cmp,
    l.do_piece AS do_piece_cmp, l.do_date AS do_date_cmp, l.do_ref AS do_ref_cmp, ar_ref, ac_refclient,
    af_reffourniss, dl_design, dl_piecebc, dl_piecebl, dl_datebc, dl_datebl, dl_datepl, dl_qte, dl_qtebc,
    dl_prixunitaire, dl_montantht
FROM h JOIN l ON h.ct_numpayeur = l.ct_num AND h.turn = l.turn
