SELECT * EXCLUDE (extracted_at) FROM line_versions WHERE extracted_at IS NULL
