WITH firsts AS (
    SELECT *
    FROM ordered_sales
    WHERE code_famille IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY code_famille)
)
SELECT 1 + row_number() OVER (ORDER BY place) AS id_famille, code_famille, libelle_famille, libelle_sous_famille
FROM firsts
UNION ALL SELECT 1, 'INC', 'Inconnu', 'Inconnu'
