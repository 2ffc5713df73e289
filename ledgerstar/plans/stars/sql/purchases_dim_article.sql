WITH firsts AS (
    SELECT * FROM ordered_purchases
    WHERE code_article IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY code_article)
)
SELECT 1 + row_number() OVER (ORDER BY place) AS article_id, code_article AS ar_ref, designation AS ar_designation,
    coalesce(famille_id, 1) AS famille_id
FROM firsts LEFT JOIN purchases_dim_family f ON code_famille = f.fa_codef AND f.famille_id > 1
UNION ALL SELECT 1, 'INC', 'Inconnu', 1
