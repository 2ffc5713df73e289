-- Base and extracted lines with missing text made null, and why staging drops each.
WITH nulled AS (
    SELECT row_no, extracted_at, dl_no, do_domaine, do_type,
        present(do_piece) AS do_piece, present(do_date) AS do_date, present(do_ref) AS do_ref,
        present(ct_num) AS ct_num, present(ar_ref) AS ar_ref, present(ac_refclient) AS ac_refclient,
        present(af_reffourniss) AS af_reffourniss, present(dl_design) AS dl_design,
        present(dl_piecebc) AS dl_piecebc, present(dl_piecebl) AS dl_piecebl, present(dl_datebc) AS dl_datebc,
        present(dl_datebl) AS dl_datebl, present(dl_datepl) AS dl_datepl, present(dl_qte) AS dl_qte,
        present(dl_qtebc) AS dl_qtebc, present(dl_prixunitaire) AS dl_prixunitaire,
        present(dl_montantht) AS dl_montantht
    FROM (SELECT * FROM f_docligne UNION ALL BY NAME SELECT DISTINCT * FROM docligne_updates)
)
SELECT *,
    trim(regexp_replace(dl_design, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS clean_design,
    nullif(regexp_extract(clean_design, '(?i:LIVREE)[Ss]? (?i:PAR BL) ?(?:[Nn]°?)? ?([0-9]+)', 1), '') AS found_note,
    CASE
        WHEN coalesce(ac_refclient, af_reffourniss) IS NOT NULL THEN NULL
        WHEN coalesce(do_piece, do_date, do_ref, ct_num, ar_ref, dl_design, dl_piecebc, dl_piecebl,
            dl_datebc, dl_datebl, dl_datepl) IS NOT NULL THEN 'no_reference'
        WHEN coalesce(dl_no, do_domaine, do_type) IS NULL
            AND coalesce(dl_qte, dl_qtebc, dl_prixunitaire, dl_montantht) IS NULL THEN 'empty'
        WHEN dl_no != 0 OR do_domaine != 0 OR do_type != 0 THEN 'no_reference'
        WHEN list_bool_and([n IS NULL OR as_number(n) IS NOT DISTINCT FROM 0
            FOR n IN [dl_qte, dl_qtebc, dl_prixunitaire, dl_montantht]]) THEN 'zeros'
        ELSE 'no_reference'
    END AS reason
FROM nulled
