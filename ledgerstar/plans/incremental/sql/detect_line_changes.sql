WITH base AS (
    SELECT * FROM typed_line_versions WHERE extracted_at IS NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY dl_no)
),
compared AS (
    SELECT n.dl_no, n.extracted_at, o.dl_no IS NULL AS is_new,
        CAST(coalesce(n.value, 0) - coalesce(o.value, 0) AS DECIMAL(30, 6)) AS value_change,
        concat_ws(',',
            CASE WHEN n.ac_refclient IS DISTINCT FROM o.ac_refclient THEN 'ac_refclient' END,
            CASE WHEN n.af_reffourniss IS DISTINCT FROM o.af_reffourniss THEN 'af_reffourniss' END,
            CASE WHEN n.ar_ref IS DISTINCT FROM o.ar_ref THEN 'ar_ref' END,
            CASE WHEN n.ct_num IS DISTINCT FROM o.ct_num THEN 'ct_num' END,
            CASE WHEN n.dl_datebc IS DISTINCT FROM o.dl_datebc THEN 'dl_datebc' END,
            CASE WHEN n.dl_datebl IS DISTINCT FROM o.dl_datebl THEN 'dl_datebl' END,
            CASE WHEN n.dl_datepl IS DISTINCT FROM o.dl_datepl THEN 'dl_datepl' END,
            CASE WHEN n.dl_design IS DISTINCT FROM o.dl_design THEN 'dl_design' END,
            CASE WHEN n.dl_montantht IS DISTINCT FROM o.dl_montantht THEN 'dl_montantht' END,
            CASE WHEN n.dl_piecebc IS DISTINCT FROM o.dl_piecebc THEN 'dl_piecebc' END,
            CASE WHEN n.dl_piecebl IS DISTINCT FROM o.dl_piecebl THEN 'dl_piecebl' END,
            CASE WHEN n.dl_prixunitaire IS DISTINCT FROM o.dl_prixunitaire THEN 'dl_prixunitaire' END,
            CASE WHEN n.dl_qte IS DISTINCT FROM o.dl_qte THEN 'dl_qte' END,
            CASE WHEN n.dl_qtebc IS DISTINCT FROM o.dl_qtebc THEN 'dl_qtebc' END,
            CASE WHEN n.do_date IS DISTINCT FROM o.do_date THEN 'do_date' END,
            CASE WHEN n.do_domaine IS DISTINCT FROM o.do_domaine THEN 'do_domaine' END,
            CASE WHEN n.do_piece IS DISTINCT FROM o.do_piece THEN 'do_piece' END,
            CASE WHEN n.do_ref IS DISTINCT FROM o.do_ref THEN 'do_ref' END,
            CASE WHEN n.do_type IS DISTINCT FROM o.do_type THEN 'do_type' END
        ) AS differing
    FROM newest_lines n LEFT JOIN base o ON n.dl_no = o.dl_no
    WHERE n.extracted_at IS NOT NULL
)
SELECT dl_no, extracted_at,
    CASE WHEN is_new THEN 'inserted' WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN differing END AS changed_columns, value_change
FROM compared
