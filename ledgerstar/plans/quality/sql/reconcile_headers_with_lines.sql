WITH headers AS (
    SELECT do_domaine, trimmed(do_piece) AS number, row_no, as_amount(fnt_totalht) AS header_total
    FROM staged_headers
    QUALIFY row_no = min(row_no) OVER (PARTITION BY do_domaine, number)
),
sums AS (
    SELECT do_domaine, trimmed(do_piece) AS number, count(*) AS n, total(value) AS summed FROM first_lines GROUP BY ALL
)
SELECT do_domaine, number AS do_piece, header_total, coalesce(n, 0) AS line_count, coalesce(summed, 0) AS line_total,
    (header_total - line_total)::DECIMAL(30, 6) AS difference,
    CASE
        WHEN row_no IS NULL THEN 'no_header'
        WHEN n IS NULL THEN 'no_lines'
        WHEN header_total IS NULL THEN 'no_total'
        WHEN difference = 0 THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM headers FULL JOIN sums USING (do_domaine, number)
WHERE do_domaine IN (0, 1) AND number IS NOT NULL
