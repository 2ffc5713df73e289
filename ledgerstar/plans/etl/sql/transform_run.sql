SELECT 'staging' AS zone, table_name, staged_rows AS row_count FROM stage_all_tables
UNION ALL SELECT 'wide', 'ventes', count(*) FROM ordered_sales
UNION ALL SELECT 'wide', 'achats', count(*) FROM ordered_purchases
UNION ALL SELECT schema_name, table_name, source_rows FROM load_warehouse WHERE status != 'no_source'
