WITH targets (load_order, schema_name, table_name) AS (
    VALUES (1, 'ventes', 'dim_client'), (2, 'ventes', 'dim_temps'), (3, 'ventes', 'dim_famillesarticles'),
        (4, 'ventes', 'dim_article'), (5, 'ventes', 'fact_ventes'), (6, 'achats', 'dim_date'),
        (7, 'achats', 'dim_fournisseur'), (8, 'achats', 'dim_mode_expedition'), (9, 'achats', 'dim_famille_article'),
        (10, 'achats', 'dim_article'), (11, 'achats', 'docligne'), (12, 'achats', 'fact_achats')
),
offered (target, natural_key) AS (
    SELECT 1, code_client FROM sales_dim_customer
    UNION ALL SELECT 2, date_cle::VARCHAR FROM sales_dim_date
    UNION ALL SELECT 3, code_famille FROM sales_dim_family
    UNION ALL SELECT 4, code_article FROM sales_dim_article
    UNION ALL SELECT 5, dl_no::VARCHAR FROM ordered_sales
    UNION ALL SELECT 6, date_full::VARCHAR FROM purchases_dim_date
    UNION ALL SELECT 7, ct_numpayeur FROM purchases_dim_supplier
    UNION ALL SELECT 8, code_expedit FROM purchases_dim_ship_mode
    UNION ALL SELECT 9, fa_codef FROM purchases_dim_family
    UNION ALL SELECT 10, ar_ref FROM purchases_dim_article
    UNION ALL SELECT 12, bon_de_commande FROM ordered_purchases
)
SELECT load_order, schema_name, table_name,
    CASE
        WHEN table_name = 'docligne' THEN 'no_source'
        WHEN count(natural_key) = 0 THEN 'empty'
        ELSE 'loaded'
    END AS status,
    count(target) AS source_rows,
    count(target) - count(natural_key) AS null_key_rows,
    count(natural_key) - count(DISTINCT natural_key) AS duplicate_rows,
    count(DISTINCT natural_key) AS loaded_rows
FROM targets LEFT JOIN offered ON load_order = target
GROUP BY load_order, schema_name, table_name
