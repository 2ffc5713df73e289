SELECT table_name,
    count(row_no) AS raw_rows,
    count(*) FILTER (reason IN ('empty', 'zeros')) AS junk_rows,
    count(*) FILTER (reason = 'no_reference') AS no_reference_rows,
    if(table_name = 'f_docligne', (SELECT count(dl_piecebl) FROM backfill_delivery_notes), 0) AS backfilled_rows,
    count(row_no) FILTER (reason IS NULL) AS staged_rows,
    if(staged_rows > 0, 'written', 'skipped') AS status
FROM (SELECT DISTINCT table_name FROM source_columns) LEFT JOIN staging_verdicts USING (table_name)
GROUP BY table_name
