WITH texts AS (
    SELECT table_name, column_name, value AS raw_text, count(*) AS occurrences
    FROM source_cells
    WHERE column_name IN ('dl_qte', 'dl_qtebc', 'dl_prixunitaire', 'dl_montantht') OR starts_with(column_name, 'fnt_')
    GROUP BY ALL
)
SELECT *, as_number(raw_text) AS as_number, as_integer(raw_text) AS as_integer,
    CASE WHEN present(raw_text) IS NULL THEN 'missing' WHEN as_number IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome
FROM texts
