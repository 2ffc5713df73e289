SELECT table_name, row_no, column_name FROM primary_key_values WHERE key_value IS NULL
UNION ALL SELECT 'f_famille', row_no, 'fa_intitule' FROM staged_families WHERE fa_intitule IS NULL
