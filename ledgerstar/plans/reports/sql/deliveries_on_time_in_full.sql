WITH headers AS (
    SELECT do_domaine, trimmed(do_piece) AS number, as_time(do_datelivr)::DATE AS planned FROM staged_headers
    QUALIFY row_no = min(row_no) OVER (PARTITION BY do_domaine, number)
),
lines AS (
    SELECT do_domaine, ct_num, trimmed(do_piece) AS number, as_time(dl_datebl)::DATE AS delivered,
        as_amount(dl_qte) AS billed, as_amount(dl_qtebc) AS ordered
    FROM first_lines
    WHERE do_domaine IN (0, 1) AND do_type IN (3, 6, 7, 13, 16, 17)
),
judged AS (
    SELECT *, year(planned) > 1900 AND year(delivered) > 1900 AND billed IS NOT NULL AND ordered IS NOT NULL AS rated
    FROM lines LEFT JOIN headers USING (do_domaine, number)
)
SELECT *, perfect_lines / nullif(rated_lines, 0) AS perfect_share
FROM (
    SELECT do_domaine, ct_num, if(year(delivered) > 1900, year(delivered), NULL)::INTEGER AS annee,
        count(*) AS line_count, count(*) FILTER (rated) AS rated_lines,
        count(*) FILTER (rated AND delivered <= planned) AS on_time_lines,
        count(*) FILTER (rated AND billed >= ordered) AS in_full_lines,
        count(*) FILTER (rated AND delivered <= planned AND billed >= ordered) AS perfect_lines
    FROM judged
    GROUP BY ALL
)
