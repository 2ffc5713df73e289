WITH counts AS (SELECT table_name, column_name, value, count(*) AS n FROM staged_cells GROUP BY ALL),
sized AS (
    SELECT *, (sum(n) OVER whole)::BIGINT AS filled, count(*) OVER whole AS distinct_values
    FROM counts
    WINDOW whole AS (PARTITION BY table_name, column_name)
)
SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
    p.column_name AS parent_column, c.filled AS child_rows, sum(c.n)::BIGINT AS matched_rows, p.filled AS parent_rows,
    p.distinct_values AS parent_values
FROM sized c JOIN sized p USING (value)
WHERE (c.table_name != p.table_name OR c.column_name != p.column_name) AND p.distinct_values >= 0.9 * p.filled
GROUP BY ALL
HAVING matched_rows >= 0.8 * child_rows
