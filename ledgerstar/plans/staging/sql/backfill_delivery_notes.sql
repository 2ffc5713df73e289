SELECT row_no, dl_no, clean_design, found_note AS dl_piecebl
FROM screened_lines l
WHERE extracted_at IS NULL AND reason IS NULL AND l.dl_piecebl IS NULL
