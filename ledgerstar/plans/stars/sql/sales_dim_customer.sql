WITH firsts AS (SELECT ct_num, min(row_no) AS place FROM staged_lines WHERE ct_num IS NOT NULL GROUP BY ct_num)
SELECT 1 + row_number() OVER (ORDER BY place) AS dim_client_id, ct_num AS code_client, ct_intitule AS raison_sociale,
    NULL AS famille_client, NULL AS responsable_dossier, NULL AS representant
FROM firsts LEFT JOIN first_accounts USING (ct_num)
UNION ALL SELECT 1, 'INC', 'Inconnu', 'Inconnu', 'Inconnu', 'Inconnu'
