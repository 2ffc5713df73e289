SELECT * EXCLUDE (extracted_at, value) FROM typed_line_versions WHERE extracted_at IS NULL
