WITH used AS (
    SELECT ct_num, as_amount(dl_montantht) AS value FROM staged_lines ANTI JOIN staged_accounts USING (ct_num)
),
sums AS (
    SELECT ct_num, count(*) AS line_count, total(value) AS total_ht FROM used WHERE ct_num IS NOT NULL GROUP BY ALL
),
arrivals AS (SELECT ct_num, min(extracted_at) AS arrived_at FROM screened_accounts GROUP BY ct_num)
SELECT ct_num, line_count, total_ht, if(arrived_at IS NULL, 'still_missing', 'arrived') AS status, arrived_at,
    ct_intitule AS raison_sociale
FROM sums LEFT JOIN arrivals USING (ct_num) LEFT JOIN newest_accounts USING (ct_num)
