SELECT dl_no, as_integer(num_cde) AS num_cde, date_bl, num_bl, qte_fact AS qte_vendue, prix_unitaire,
    tot_ht AS montant_ht, coalesce(dim_client_id, 1) AS dim_client_id, coalesce(dim_article_id, 1) AS dim_article_id,
    coalesce(dim_temps_id, 1) AS dim_temps_id
FROM ordered_sales w
LEFT JOIN sales_dim_customer c ON w.code_client = c.code_client AND c.dim_client_id > 1
LEFT JOIN sales_dim_article a ON w.code_article = a.code_article AND a.dim_article_id > 1
LEFT JOIN sales_dim_date d ON w.date_bl = d.date_cle AND d.dim_temps_id > 1
