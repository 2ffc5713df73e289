-- The newest typed version of each line over the base export and all extracts.
SELECT * FROM typed_line_versions
WHERE dl_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dl_no ORDER BY extracted_at DESC NULLS LAST, row_no) = 1
