WITH counted AS (
    SELECT table_name, column_name, column_no, count(nullif(value, '')) AS filled_count,
        CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS char_count
    FROM source_columns LEFT JOIN source_cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, column_no,
    max(filled_count) FILTER (column_name = 'row_no') OVER (PARTITION BY table_name) AS row_count,
    filled_count, char_count
FROM counted
