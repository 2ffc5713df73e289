WITH ruled AS (
    SELECT table_name, row_no, column_name,
        CASE
            WHEN table_name = 'f_artfourniss' AND column_name = 'ct_num' THEN NULL
            WHEN column_name IN ('fa_codefamille', 'fa_central', 'ar_ref', 'ct_num', 'af_reffourniss', 'dl_piecebc',
                'dl_piecebl') THEN 'length_50'
            WHEN column_name IN ('fa_intitule', 'ar_design', 'ct_intitule', 'ac_refclient', 'dl_design')
                THEN 'length_255'
            WHEN column_name IN ('dl_qte', 'dl_prixunitaire', 'dl_montantht') THEN 'amount'
            WHEN column_name IN ('do_date', 'dl_datebl') THEN 'time'
        END AS rule,
        value, length(value)::INTEGER AS value_length
    FROM staged_cells
    WHERE table_name != 'f_docentete'
)
SELECT * FROM ruled
WHERE CASE rule
    WHEN 'length_50' THEN value_length > 50
    WHEN 'length_255' THEN value_length > 255
    WHEN 'amount' THEN as_amount(value) IS NULL
    WHEN 'time' THEN as_time(value) IS NULL
END
