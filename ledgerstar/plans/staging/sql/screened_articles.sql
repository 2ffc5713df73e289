-- Articles with missing text made null, and why staging drops each.
WITH nulled AS (
    SELECT row_no, present(ar_ref) AS ar_ref, present(ar_design) AS ar_design, present(ar_prixach) AS ar_prixach,
        present(fa_codefamille) AS fa_codefamille
    FROM f_article
)
SELECT *,
    CASE
        WHEN coalesce(ar_ref, ar_design, fa_codefamille) IS NOT NULL THEN NULL
        WHEN ar_prixach IS NULL THEN 'empty'
        WHEN as_number(ar_prixach) = 0 THEN 'zeros'
    END AS reason
FROM nulled
