-- Base and extracted accounts with missing text made null, and why staging drops each.
WITH nulled AS (
    SELECT row_no, extracted_at, present(ct_num) AS ct_num, ct_type, present(ct_intitule) AS ct_intitule,
        present(ct_numpayeur) AS ct_numpayeur, present(ct_siret) AS ct_siret, present(ct_contact) AS ct_contact,
        present(ct_adresse) AS ct_adresse, present(ct_complement) AS ct_complement,
        present(ct_codepostal) AS ct_codepostal, present(ct_ville) AS ct_ville, present(ct_telephone) AS ct_telephone,
        present(ct_telecopie) AS ct_telecopie, present(ct_commentaire) AS ct_commentaire
    FROM (SELECT * FROM f_comptet UNION ALL BY NAME SELECT DISTINCT * FROM comptet_updates)
)
SELECT *,
    CASE
        WHEN coalesce(ct_num, ct_intitule, ct_numpayeur, ct_siret, ct_contact, ct_adresse, ct_complement,
            ct_codepostal, ct_ville, ct_telephone, ct_telecopie, ct_commentaire) IS NOT NULL THEN NULL
        WHEN ct_type IS NULL THEN 'empty'
        WHEN ct_type = 0 THEN 'zeros'
    END AS reason
FROM nulled
