-- The first staged row of each line id, with its value and its document date as a time.
SELECT *, as_amount(dl_montantht) AS value, as_time(do_date) AS dated
FROM staged_lines
WHERE dl_no IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY dl_no)
