SELECT (row_number() OVER (ORDER BY paired_rows DESC, target_table, target_column, base_column))::INTEGER AS rank_no,
    target_table[3:] AS table_label, target_column, base_column, paired_rows,
    (SELECT count(*) - 3 FROM source_columns WHERE table_name IN ('f_docentete', target_table))::INTEGER AS column_count
FROM discover_join_keys
WHERE status = 'reussite'
QUALIFY rank_no <= 20
