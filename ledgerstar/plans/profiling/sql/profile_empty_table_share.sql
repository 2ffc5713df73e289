SELECT count(*) AS table_count, count(*) FILTER (row_count = 0) AS empty_count,
    floor(10000 * empty_count / table_count + 0.5) / 100 AS empty_pct
FROM profile_table_sizes
