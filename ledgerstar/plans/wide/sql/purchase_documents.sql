-- The first base purchase header of each document number, null included.
SELECT * FROM purchase_header_versions
WHERE extracted_at IS NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY bon_de_commande)
