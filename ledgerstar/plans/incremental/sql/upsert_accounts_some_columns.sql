SELECT n.ct_num, s.ct_type, n.ct_intitule, s.ct_numpayeur, s.ct_siret, s.ct_contact, n.ct_adresse, s.ct_complement,
    n.ct_codepostal, n.ct_ville, n.ct_telephone, s.ct_telecopie, s.ct_commentaire,
    CASE WHEN n.extracted_at IS NULL THEN 'kept' WHEN s.ct_num IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM newest_accounts n LEFT JOIN first_accounts s ON n.ct_num = s.ct_num
