-- Staged lines of the base export and of all extracts, numbers and dates still text.
SELECT * EXCLUDE (clean_design, found_note, reason) REPLACE (coalesce(dl_piecebl, found_note) AS dl_piecebl)
FROM screened_lines
WHERE reason IS NULL
