SELECT * FROM staged_accounts WHERE ct_num IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY ct_num)
