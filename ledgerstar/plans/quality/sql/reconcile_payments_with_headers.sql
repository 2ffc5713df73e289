WITH payments AS (
    SELECT *, trimmed(do_piece) AS number FROM read_csv_declared_schema
    QUALIFY dr_no IS NULL OR row_number() OVER (PARTITION BY dr_no ORDER BY file_id, record_no) = 1
),
headers AS (
    SELECT trimmed(do_piece) AS number, ct_numpayeur AS payer, row_no, as_amount(fnt_totalttc) AS total_ttc
    FROM staged_headers
    QUALIFY row_no = min(row_no) OVER (PARTITION BY number, payer)
),
numbers AS (SELECT number, count(*) AS payers, min(payer) AS only_payer FROM headers GROUP BY number),
due AS (
    SELECT number, coalesce(ct_numpayeur, if(payers = 1, only_payer, NULL)) AS payer, payers,
        count(*) AS payment_count, total(dr_montant) AS total_due, max(dr_date) AS last_due
    FROM payments LEFT JOIN numbers USING (number)
    GROUP BY ALL
)
SELECT d.number AS do_piece, d.payer AS ct_numpayeur, payment_count, total_due, last_due, total_ttc,
    CASE
        WHEN d.number IS NULL THEN 'no_document'
        WHEN d.payer IS NULL AND payers > 1 THEN 'no_payer'
        WHEN row_no IS NULL THEN 'no_header'
        WHEN total_ttc = total_due THEN 'ok'
        WHEN total_ttc != total_due THEN 'mismatch'
        ELSE 'no_total'
    END AS status
FROM due d LEFT JOIN headers h ON d.number = h.number AND (d.payer = h.payer OR d.payer IS NULL AND payers = 1)
