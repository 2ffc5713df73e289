WITH texts AS (
    SELECT table_name, column_name, value AS raw_text, count(*) AS occurrences
    FROM source_cells
    WHERE column_name IN ('do_date', 'do_datelivr', 'dl_datebc', 'dl_datebl', 'dl_datepl')
    GROUP BY ALL
)
SELECT *, as_time(raw_text) AS as_time,
    CASE WHEN present(raw_text) IS NULL THEN 'missing' WHEN as_time IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome
FROM texts
