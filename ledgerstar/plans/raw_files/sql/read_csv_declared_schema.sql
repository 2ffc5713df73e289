WITH texts AS (
    SELECT file_id, record_no,
        max(present(field)) FILTER (column_name = 'DR_NO') AS id_text,
        max(present(field)) FILTER (column_name = 'DO_PIECE') AS do_piece,
        max(present(field)) FILTER (column_name = 'CT_NUMPAYEUR') AS ct_numpayeur,
        max(present(field)) FILTER (column_name = 'DR_DATE') AS date_text,
        max(present(field)) FILTER (column_name = 'DR_MONTANT') AS amount_text,
        max(present(field)) FILTER (column_name = 'DR_LIBELLE') AS dr_libelle
    FROM csv_fields
    WHERE table_name = 'F_DOCREGL' AND record_no > 0
    GROUP BY ALL
)
SELECT file_id, record_no, as_integer(id_text) AS dr_no, do_piece, ct_numpayeur, as_time(date_text) AS dr_date,
    as_amount(amount_text) AS dr_montant, dr_libelle,
    (id_text IS NOT NULL AND dr_no IS NULL)::INTEGER + (date_text IS NOT NULL AND dr_date IS NULL)::INTEGER
        + (amount_text IS NOT NULL AND dr_montant IS NULL)::INTEGER AS unreadable_fields
FROM texts
