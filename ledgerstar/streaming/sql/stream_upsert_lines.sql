SELECT dl_no, extracted_at, do_domaine, do_piece, do_date, ct_num, ar_ref, dl_piecebl, dl_qte, dl_montantht
FROM newest_lines
