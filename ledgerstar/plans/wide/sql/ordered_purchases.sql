-- The wide purchases table with each row's place in it.
WITH payers AS (SELECT * FROM staged_accounts QUALIFY row_no = min(row_no) OVER (PARTITION BY ct_numpayeur)),
openers AS (
    SELECT *, trimmed(do_piece) AS number FROM staged_lines QUALIFY row_no = min(row_no) OVER (PARTITION BY number)
),
families AS (SELECT * FROM staged_families QUALIFY row_no = min(row_no) OVER (PARTITION BY fa_codefamille))
SELECT h.do_ref, h.ct_numpayeur AS code_fournisseur, as_time(h.do_date) AS date_achat, bon_de_commande,
    as_number(dl_qte) AS qte_fact, as_number(fnt_montanttotaltaxes) AS total_tva, as_number(fnt_totalhtnet) AS total_ht,
    as_number(fnt_totalttc) AS total_ttc, as_number(fnt_netapayer) AS net_a_payer, int_expedit AS mode_expedition,
    ct_intitule AS raison_sociale, ct_contact AS contact, ct_adresse AS adresse, ct_complement AS complement,
    ct_codepostal AS code_postal, ct_ville AS ville, ct_telephone AS telephone, ct_telecopie AS fax,
    l.ar_ref AS code_article, dl_design AS designation, a.fa_codefamille AS code_famille,
    fa_central AS libelle_famille, fa_intitule AS libelle_sous_famille,
    year(date_achat)::INTEGER AS annee, month(date_achat)::INTEGER AS mois, h.row_no AS place
FROM purchase_documents h
LEFT JOIN payers c ON h.ct_numpayeur = c.ct_numpayeur
LEFT JOIN openers l ON bon_de_commande = l.number
LEFT JOIN first_articles a ON l.ar_ref = a.ar_ref
LEFT JOIN families f ON a.fa_codefamille = f.fa_codefamille
