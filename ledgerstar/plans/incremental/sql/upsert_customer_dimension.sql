WITH stored AS (SELECT min(dim_client_id) AS dim_client_id, code_client FROM sales_dim_customer GROUP BY code_client),
newcomers AS (
    SELECT ct_num, min(row_no) AS place FROM line_versions
    WHERE extracted_at IS NOT NULL AND ct_num NOT IN (SELECT code_client FROM stored)
    GROUP BY ct_num
),
members AS (
    SELECT *, false AS is_new FROM stored
    UNION ALL
    SELECT (SELECT max(dim_client_id) FROM stored) + row_number() OVER (ORDER BY place), ct_num, true FROM newcomers
)
SELECT dim_client_id, code_client, if(dim_client_id = 1, 'Inconnu', ct_intitule) AS raison_sociale, is_new
FROM members LEFT JOIN newest_accounts ON code_client = ct_num
