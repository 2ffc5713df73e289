WITH firsts AS (
    SELECT * FROM ordered_purchases
    WHERE code_fournisseur IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY code_fournisseur)
)
SELECT 1 + row_number() OVER (ORDER BY place) AS fournisseur_id, code_fournisseur AS ct_numpayeur, raison_sociale,
    contact, adresse, complement, code_postal, ville, telephone, fax
FROM firsts
UNION ALL SELECT 1, 'INC', 'Inconnu', 'Inconnu', 'Inconnu', '', '', 'Inconnu', '', ''
