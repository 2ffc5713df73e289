SELECT * EXCLUDE (extracted_at, reason) FROM screened_accounts WHERE extracted_at IS NULL AND reason IS NULL
