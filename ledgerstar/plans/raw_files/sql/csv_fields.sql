-- Every field of the readable files; the header is record 0.
WITH bodies AS (
    SELECT file_id, table_name, regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10) AS body,
        regexp_extract_all(body, '(?:"(?:[^"]|"")*"|[^",\n]*?)(?:,|\r?\n)') AS tokens
    FROM raw_files
    WHERE lower(file_name) LIKE '%.csv'
),
pieces AS (
    SELECT file_id, table_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM bodies
    WHERE array_to_string(tokens, '') = body
),
marked AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        ends_with(lag(token, 1, chr(10)) OVER (PARTITION BY file_id ORDER BY place), chr(10)) AS opens_record
    FROM pieces
),
counted AS (
    SELECT file_id, table_name, place,
        count(*) FILTER (opens_record) OVER (PARTITION BY file_id ORDER BY place) - 1 AS record_no,
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS field
    FROM marked
    WHERE NOT (opens_record AND marked.field = '' AND token != ',')
),
fields AS (SELECT *, row_number() OVER (PARTITION BY file_id, record_no ORDER BY place) AS column_no FROM counted),
named AS (
    SELECT f.file_id, f.table_name, f.record_no, f.column_no, nullif(trimmed(h.field), '') AS column_name, f.field
    FROM fields f LEFT JOIN fields h ON f.file_id = h.file_id AND f.column_no = h.column_no AND h.record_no = 0
),
readable AS (
    SELECT file_id FROM named GROUP BY file_id
    HAVING count(column_name) = count(*) AND count(DISTINCT column_name) = max(column_no)
)
SELECT * FROM named SEMI JOIN readable USING (file_id)
