-- The newest staged row of each account over the base export and all extracts.
SELECT * FROM screened_accounts
WHERE ct_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ct_num ORDER BY extracted_at DESC NULLS LAST, row_no) = 1
