WITH counted AS (
    SELECT table_name, column_name, count(value) AS filled, count(DISTINCT value) AS distinct_values,
        max(count(value)) OVER (PARTITION BY table_name) AS row_count
    FROM source_columns LEFT JOIN source_cells USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
    distinct_values + (null_count > 0)::INTEGER AS distinct_count, row_count - distinct_count AS duplicate_count
FROM counted
WHERE column_name != 'row_no'
