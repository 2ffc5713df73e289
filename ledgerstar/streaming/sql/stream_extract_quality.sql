SELECT date_trunc('week', extracted_at)::DATE AS week_start, count(*) AS row_count, count(reason) AS dropped_rows,
    count(*) FILTER (reason IS NULL AND dl_no IS NULL) AS no_id_rows,
    count(*) FILTER (reason IS NULL AND as_time(do_date) IS NULL) AS no_date_rows,
    count(*) FILTER (reason IS NULL AND as_amount(dl_montantht) IS NULL) AS no_value_rows,
    count(l.ct_num) FILTER (reason IS NULL AND a.ct_num IS NULL) AS unknown_account_rows
FROM screened_lines l LEFT JOIN first_accounts a ON l.ct_num = a.ct_num
WHERE extracted_at IS NOT NULL
GROUP BY ALL
