SELECT * EXCLUDE (extracted_at, reason) FROM screened_headers WHERE extracted_at IS NULL AND reason IS NULL
