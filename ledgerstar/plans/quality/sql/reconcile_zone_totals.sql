WITH zoned AS (
    SELECT 'raw' AS zone, do_date, dl_montantht FROM f_docligne
    UNION ALL SELECT 'staged', do_date, dl_montantht FROM staged_lines
    UNION ALL SELECT 'wide', do_date, dl_montantht
        FROM staged_lines LEFT JOIN fill_missing_families USING (ar_ref) LEFT JOIN staged_accounts USING (ct_num)
    UNION ALL SELECT 'loaded', do_date, dl_montantht FROM first_lines
),
valued AS (SELECT zone, as_time(do_date) AS dated, as_amount(dl_montantht) AS value FROM zoned)
SELECT year(dated)::INTEGER AS annee, month(dated)::INTEGER AS mois,
    count(*) FILTER (zone = 'raw') AS raw_rows,
    coalesce(sum(value) FILTER (zone = 'raw'), 0)::DECIMAL(30, 6) AS raw_total,
    count(*) FILTER (zone = 'staged') AS staged_rows,
    coalesce(sum(value) FILTER (zone = 'staged'), 0)::DECIMAL(30, 6) AS staged_total,
    count(*) FILTER (zone = 'wide') AS wide_rows,
    coalesce(sum(value) FILTER (zone = 'wide'), 0)::DECIMAL(30, 6) AS wide_total,
    count(*) FILTER (zone = 'loaded') AS loaded_rows,
    coalesce(sum(value) FILTER (zone = 'loaded'), 0)::DECIMAL(30, 6) AS loaded_total
FROM valued
GROUP BY ALL
