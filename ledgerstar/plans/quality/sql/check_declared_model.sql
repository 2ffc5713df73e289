WITH declared (table_name, column_name, in_key, required, kind, parent) AS (
    VALUES ('F_DOCREGL', 'DR_NO', true, true, 'integer', NULL),
        ('F_DOCREGL', 'DO_PIECE', false, true, NULL, 'f_docentete'),
        ('F_DOCREGL', 'DR_DATE', false, false, 'time', NULL), ('F_DOCREGL', 'DR_MONTANT', false, true, 'amount', NULL),
        ('F_DOCREGL', 'DR_LIBELLE', false, false, 'short', NULL),
        ('F_ARTSTOCK', 'AR_REF', true, true, NULL, 'f_article'), ('F_ARTSTOCK', 'DE_NO', true, true, NULL, NULL),
        ('F_ARTSTOCK', 'CBMODIFICATION', false, true, 'time', NULL),
        ('F_ARTCLIENT', 'AR_REF', true, true, NULL, 'f_article'),
        ('F_ARTCLIENT', 'CT_NUM', true, true, NULL, 'f_comptet')
),
cells AS (
    SELECT * FROM (SELECT DISTINCT file_id, record_no, table_name FROM stage_raw_files)
    JOIN declared USING (table_name)
    LEFT JOIN stage_raw_files USING (file_id, record_no, table_name, column_name)
),
ruled AS (
    SELECT file_id, record_no, c.column_name,
        CASE
            WHEN c.value IS NULL THEN if(required, 'required', NULL)
            WHEN kind = 'integer' AND as_integer(c.value) IS NULL THEN 'type'
            WHEN kind = 'time' AND as_time(c.value) IS NULL THEN 'type'
            WHEN kind = 'amount' AND as_amount(c.value) IS NULL THEN 'type'
            WHEN kind = 'short' AND length(c.value) > 16 THEN 'length'
            WHEN parent IS NOT NULL AND p.value IS NULL THEN 'reference'
        END AS rule,
        c.table_name, c.value
    FROM cells c LEFT JOIN (SELECT DISTINCT table_name, column_name, value FROM staged_cells) p
        ON p.table_name = parent AND p.column_name = lower(c.column_name) AND p.value = c.value
),
record_keys AS (
    SELECT file_id, record_no, table_name, string_agg(column_name, ',' ORDER BY column_name) AS key_name,
        list(value ORDER BY column_name) AS key_values
    FROM cells WHERE in_key GROUP BY ALL HAVING count(value) = count(*)
)
SELECT * FROM ruled WHERE rule IS NOT NULL
UNION ALL
SELECT file_id, record_no, key_name, 'repeated_key', table_name, NULL FROM record_keys
QUALIFY row_number() OVER (PARTITION BY table_name, key_values ORDER BY file_id, record_no) > 1
