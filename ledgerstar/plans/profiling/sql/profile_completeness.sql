WITH lists (schemas, table_name, names) AS (
    VALUES
        (['VENTES', 'ACHATS'], 'f_docligne', ['dl_no', 'ac_refclient', 'ar_ref', 'ct_num', 'dl_datebl', 'dl_design',
            'dl_qte', 'dl_prixunitaire', 'dl_montantht', 'do_date']),
        (['VENTES', 'ACHATS'], 'f_famille', ['fa_codefamille', 'fa_central', 'fa_intitule']),
        (['VENTES', 'ACHATS'], 'f_comptet', ['ct_num', 'ct_intitule']),
        (['VENTES', 'ACHATS'], 'f_article', ['ar_ref', 'fa_codefamille']),
        (['VENTES'], 'f_docligne', ['dl_piecebl']),
        (['ACHATS'], 'f_docligne', ['af_reffourniss', 'dl_piecebc']),
        (['ACHATS'], 'f_artfourniss', ['af_reffourniss', 'ar_ref'])
),
wanted AS (
    SELECT schema_name, table_name, unnest(names) AS column_name
    FROM (SELECT unnest(schemas) AS schema_name, * FROM lists)
),
line_cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stage_lines) ON COLUMNS(*) INTO NAME column_name VALUE value),
cells AS (
    SELECT table_name, column_name, value FROM staged_cells WHERE table_name != 'f_docligne'
    UNION ALL SELECT 'f_docligne', column_name, value FROM line_cells
)
SELECT schema_name, table_name, column_name, staged_rows AS row_count, count(value) AS filled_count,
    if(staged_rows = 0, 0, floor(10000 * count(value) / staged_rows + 0.5) / 100) AS filled_pct
FROM wanted JOIN stage_all_tables USING (table_name) LEFT JOIN cells USING (table_name, column_name)
GROUP BY schema_name, table_name, column_name, staged_rows
