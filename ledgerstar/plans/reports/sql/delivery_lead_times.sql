WITH dated_lines AS (
    SELECT do_domaine, ct_num, as_time(dl_datebc)::DATE AS ordered, as_time(dl_datebl)::DATE AS delivered
    FROM first_lines
),
lists AS (
    SELECT do_domaine, ct_num, count(*) AS line_count, list_sort(list((delivered - ordered)::INTEGER)) AS waits
    FROM dated_lines
    WHERE do_domaine IN (0, 1) AND ct_num IS NOT NULL AND year(ordered) > 1900 AND delivered >= ordered
    GROUP BY ALL
)
SELECT do_domaine, ct_num, line_count, waits[(line_count + 1) // 2] AS median_days,
    waits[(9 * line_count + 9) // 10] AS p90_days, waits[-1] AS max_days
FROM lists
