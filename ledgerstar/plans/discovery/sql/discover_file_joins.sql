WITH bases (base_table, base_column) AS (
    VALUES ('f_docentete', 'ct_numpayeur'), ('f_docentete', 'do_piece'), ('f_docentete', 'do_ref'),
        ('f_famille', 'fa_codefamille'), ('f_article', 'ar_ref'), ('f_comptet', 'ct_num'), ('f_docligne', 'dl_no'),
        ('f_artfourniss', 'af_reffourniss')
),
base_values AS (
    SELECT table_name AS base_table, column_name AS base_column, value, count(*) AS base_rows
    FROM staged_cells GROUP BY ALL
),
target_values AS (
    SELECT table_name AS target_table, column_name AS target_column, value, count(value) AS own_rows
    FROM stage_raw_files GROUP BY ALL
)
SELECT base_table, base_column, target_table, target_column,
    if(count(base_rows) > 0, 'reussite', 'sin_interseccion') AS status, sum(own_rows)::BIGINT AS target_rows,
    sum(if(base_rows > 0, own_rows, 0))::BIGINT AS matched_rows, count(base_rows) AS common_values,
    sum(least(coalesce(base_rows, 0), own_rows))::BIGINT AS paired_rows
FROM (SELECT * FROM bases, target_values) LEFT JOIN base_values USING (base_table, base_column, value)
GROUP BY ALL
