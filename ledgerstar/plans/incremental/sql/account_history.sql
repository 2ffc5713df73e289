WITH states AS (
    SELECT *, [ct_intitule, ct_adresse, ct_codepostal, ct_ville, ct_telephone] AS state
    FROM screened_accounts
    WHERE ct_num IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY ct_num, extracted_at)
),
changes AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ct_num ORDER BY extracted_at NULLS FIRST)
)
SELECT ct_num, (row_number() OVER in_time)::INTEGER AS version_no, ct_intitule, ct_adresse, ct_codepostal, ct_ville,
    ct_telephone, extracted_at AS valid_from, lead(extracted_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY ct_num ORDER BY extracted_at NULLS FIRST)
