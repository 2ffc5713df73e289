WITH entries AS (
    SELECT * FROM stage_supplier_articles QUALIFY row_no = min(row_no) OVER (PARTITION BY af_reffourniss, ct_num)
)
SELECT dl_no, ct_num, af_reffourniss, as_amount(dl_prixunitaire) AS paid_price,
    CASE
        WHEN as_amount(af_prixachnouv) IS NOT NULL AND dated >= as_time(af_dateapplication)
            THEN as_amount(af_prixachnouv)
        ELSE as_amount(af_prixach)
    END AS list_price,
    ((paid_price - list_price) * as_amount(dl_qte))::DECIMAL(38, 6) AS overpaid
FROM purchase_lines LEFT JOIN entries USING (af_reffourniss, ct_num)
