-- Families with missing text made null, and why staging drops each.
WITH nulled AS (
    SELECT row_no, present(fa_codefamille) AS fa_codefamille, present(fa_central) AS fa_central,
        present(fa_intitule) AS fa_intitule
    FROM f_famille
)
SELECT *, CASE WHEN coalesce(fa_codefamille, fa_central, fa_intitule) IS NULL THEN 'empty' END AS reason
FROM nulled
