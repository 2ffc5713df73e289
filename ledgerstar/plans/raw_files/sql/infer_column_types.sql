WITH cells AS (SELECT table_name, column_name, if(record_no > 0, present(field), NULL) AS value FROM csv_fields),
counts AS (
    SELECT table_name, column_name, count(value) AS filled_count, count(as_integer(value)) AS integer_count,
        count(as_number(value)) AS number_count, count(as_time(value)) AS time_count,
        coalesce(max(length(value)), 0)::INTEGER AS max_length
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name,
    CASE
        WHEN filled_count = 0 THEN 'empty'
        WHEN integer_count = filled_count THEN 'integer'
        WHEN number_count = filled_count THEN 'number'
        WHEN time_count = filled_count THEN 'time'
        ELSE 'text'
    END AS inferred_type,
    filled_count, integer_count, number_count, time_count, max_length
FROM counts
