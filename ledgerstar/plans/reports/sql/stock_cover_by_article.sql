WITH records AS (
    SELECT file_id, record_no,
        max(value) FILTER (column_name = 'AR_REF') AS ar_ref, max(value) FILTER (column_name = 'DE_NO') AS depot,
        max(value) FILTER (column_name = 'CBMODIFICATION') AS changed,
        max(value) FILTER (column_name = 'AS_QTESTO') AS quantity,
        max(value) FILTER (column_name = 'AS_MONTSTO') AS worth
    FROM stage_raw_files WHERE table_name = 'F_ARTSTOCK' GROUP BY ALL
),
counted AS (
    SELECT ar_ref, 1 AS depots, as_amount(quantity) AS stocked, as_amount(worth) AS valued FROM records
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ar_ref, depot ORDER BY as_time(changed) DESC NULLS LAST, file_id, record_no
    )
    UNION ALL BY NAME
    SELECT ar_ref, as_amount(dl_qte) AS sold FROM sales_lines WHERE DATE '2024-12-31' - dated::DATE BETWEEN 0 AND 89
)
SELECT *, if(sold_qty > 0, (90 * stock_qty)::VARCHAR::DOUBLE / sold_qty::VARCHAR::DOUBLE, NULL) AS cover_days
FROM (
    SELECT ar_ref, count(depots) AS depot_count, total(stocked) AS stock_qty, total(valued) AS stock_value,
        total(sold) AS sold_qty
    FROM counted WHERE ar_ref IS NOT NULL GROUP BY ar_ref
)
