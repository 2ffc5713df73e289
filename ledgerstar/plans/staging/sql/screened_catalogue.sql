-- Catalogue entries with missing text made null, and why staging drops each.
WITH nulled AS (
    SELECT row_no, present(af_reffourniss) AS af_reffourniss, present(ar_ref) AS ar_ref, present(ct_num) AS ct_num,
        present(af_prixach) AS af_prixach, present(af_prixachnouv) AS af_prixachnouv,
        present(af_dateapplication) AS af_dateapplication, present(af_delaiappro) AS af_delaiappro, af_principal
    FROM f_artfourniss
)
SELECT *,
    CASE
        WHEN af_reffourniss IS NOT NULL THEN NULL
        WHEN coalesce(ar_ref, ct_num, af_dateapplication) IS NOT NULL OR af_principal != 0 THEN 'no_reference'
        WHEN af_principal IS NULL AND coalesce(af_prixach, af_prixachnouv, af_delaiappro) IS NULL THEN 'empty'
        WHEN list_bool_and([n IS NULL OR as_number(n) IS NOT DISTINCT FROM 0
            FOR n IN [af_prixach, af_prixachnouv, af_delaiappro]]) THEN 'zeros'
        ELSE 'no_reference'
    END AS reason
FROM nulled
