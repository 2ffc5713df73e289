WITH pairs AS (
    SELECT table_name, a.column_name AS determinant, b.column_name AS dependent, a.value, count(*) AS uses
    FROM staged_cells a JOIN staged_cells b USING (table_name, row_no)
    WHERE a.column_name != b.column_name
    GROUP BY table_name, a.column_name, b.column_name, a.value, b.value
),
by_value AS (
    SELECT table_name, determinant, dependent, value, sum(uses) AS size, max(uses) AS usual, count(*) AS choices
    FROM pairs GROUP BY ALL
)
SELECT table_name, determinant, dependent, sum(size)::BIGINT AS row_count, count(*) AS group_count,
    count(*) FILTER (choices > 1) AS conflict_groups, sum(size - usual)::BIGINT AS odd_rows
FROM by_value
GROUP BY ALL
HAVING row_count > group_count AND 20 * odd_rows <= row_count - group_count
