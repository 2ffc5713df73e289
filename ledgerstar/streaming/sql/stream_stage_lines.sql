SELECT * EXCLUDE (value) FROM typed_line_versions WHERE extracted_at IS NOT NULL
