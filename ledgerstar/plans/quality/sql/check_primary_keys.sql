SELECT table_name, key_value, column_name, if(key_value IS NULL, 'null_key', 'repeated') AS problem,
    count(*) AS row_count, min(row_no) AS first_row_no
FROM primary_key_values
GROUP BY table_name, key_value, column_name
HAVING key_value IS NULL OR count(*) > 1
