WITH declared AS (
    SELECT 'fact_ventes' AS fact_table, unnest(['dim_client_id', 'dim_article_id', 'dim_temps_id']) AS key_column
    UNION ALL SELECT 'fact_achats', unnest(['date_id', 'fournisseur_id', 'article_id', 'mode_id'])
),
uses AS (
    SELECT key_column, member, montant_ht AS money
    FROM sales_star UNPIVOT (member FOR key_column IN (dim_client_id, dim_article_id, dim_temps_id))
    UNION ALL
    SELECT key_column, member, total_ht
    FROM purchases_star UNPIVOT (member FOR key_column IN (date_id, fournisseur_id, article_id, mode_id))
),
amounts AS (SELECT *, CASE WHEN member = 1 THEN try_cast(money::VARCHAR AS DECIMAL(20, 6)) END AS at_stake FROM uses)
SELECT fact_table, key_column, count(member) AS fact_rows, count(*) FILTER (member = 1) AS unknown_rows,
    total(at_stake) AS unknown_total, if(fact_rows = 0, 0, unknown_rows / fact_rows) AS unknown_share
FROM declared LEFT JOIN amounts USING (key_column)
GROUP BY fact_table, key_column
