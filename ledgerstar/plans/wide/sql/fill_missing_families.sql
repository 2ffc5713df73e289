WITH joined AS (
    SELECT a.row_no AS article_row_no, f.row_no AS family_row_no, ar_ref, a.fa_codefamille AS code_famille,
        trimmed(fa_central) AS given, trimmed(fa_intitule) AS libelle_sous_famille,
        CASE
            WHEN libelle_sous_famille IN ('THERMODUR FINITION', 'DECOUPE A PARTIR PLAQUES MOULEES',
                'THERMOPLASTIQUE FINITION', 'NEGOCE ET FINITION DECOUPE') THEN 'FABR'
            WHEN libelle_sous_famille = 'COLLECTION' THEN 'ACHA'
            WHEN libelle_sous_famille = 'PLAQUES MOULEES POUR LA NEGOCE' THEN 'NEGO'
        END AS implied
    FROM staged_articles a LEFT JOIN staged_families f ON a.fa_codefamille = f.fa_codefamille
)
SELECT article_row_no, family_row_no, ar_ref, code_famille, coalesce(given, implied) AS libelle_famille,
    libelle_sous_famille, given IS NULL AND implied IS NOT NULL AS was_filled
FROM joined
