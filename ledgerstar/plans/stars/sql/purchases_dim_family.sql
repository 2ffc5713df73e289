WITH firsts AS (
    SELECT * FROM ordered_purchases
    WHERE code_famille IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY code_famille)
)
SELECT 1 + row_number() OVER (ORDER BY place) AS famille_id, code_famille AS fa_codef, libelle_famille AS fa_central,
    libelle_sous_famille AS fa_intitule
FROM firsts
UNION ALL SELECT 1, 'INC', 'Inconnu', 'Inconnu'
