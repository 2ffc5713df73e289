SELECT column_name, count(*)::INTEGER AS table_count, string_agg(name, ',' ORDER BY name) AS table_names
FROM (
    SELECT DISTINCT lower(column_name) AS column_name, lower(table_name) AS name FROM lake_columns WHERE row_count > 100
)
GROUP BY column_name
HAVING count(*) > 1
