SELECT l.row_no AS line_row_no, h.row_no AS header_row_no, l.do_domaine, trimmed(l.do_piece) AS do_piece, dl_no,
    as_amount(dl_montantht) AS line_value, ct_numpayeur, int_expedit, l.extracted_at AS line_extracted_at,
    h.extracted_at AS header_extracted_at
FROM line_versions l
JOIN screened_headers h ON l.do_domaine = h.do_domaine AND trimmed(l.do_piece) = trimmed(h.do_piece)
WHERE l.extracted_at BETWEEN h.extracted_at - INTERVAL 336 HOURS AND h.extracted_at + INTERVAL 336 HOURS
