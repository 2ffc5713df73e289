-- Base and extracted headers with missing text made null, and why staging drops each.
WITH nulled AS (
    SELECT row_no, extracted_at, do_domaine, do_type,
        present(do_piece) AS do_piece, present(do_ref) AS do_ref, present(do_date) AS do_date,
        present(do_datelivr) AS do_datelivr, present(int_catcompta) AS int_catcompta,
        present(ct_numpayeur) AS ct_numpayeur, present(int_expedit) AS int_expedit,
        present(fnt_totalht) AS fnt_totalht, present(fnt_totalhtnet) AS fnt_totalhtnet,
        present(fnt_montanttotaltaxes) AS fnt_montanttotaltaxes, present(fnt_totalttc) AS fnt_totalttc,
        present(fnt_netapayer) AS fnt_netapayer
    FROM (SELECT * FROM f_docentete UNION ALL BY NAME SELECT DISTINCT * FROM docentete_updates)
)
SELECT *,
    CASE
        WHEN coalesce(do_piece, do_ref, do_date, do_datelivr, int_catcompta, ct_numpayeur, int_expedit) IS NOT NULL
            OR do_domaine != 0 OR do_type != 0 THEN NULL
        WHEN coalesce(do_domaine, do_type) IS NULL
            AND coalesce(fnt_totalht, fnt_totalhtnet, fnt_montanttotaltaxes, fnt_totalttc, fnt_netapayer) IS NULL
            THEN 'empty'
        WHEN list_bool_and([n IS NULL OR as_number(n) IS NOT DISTINCT FROM 0
            FOR n IN [fnt_totalht, fnt_totalhtnet, fnt_montanttotaltaxes, fnt_totalttc, fnt_netapayer]]) THEN 'zeros'
    END AS reason
FROM nulled
