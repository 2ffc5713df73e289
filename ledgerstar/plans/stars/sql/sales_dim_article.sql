WITH firsts AS (
    SELECT *
    FROM ordered_sales
    WHERE code_article IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY code_article)
)
SELECT 1 + row_number() OVER (ORDER BY place) AS dim_article_id, code_article, designation,
    coalesce(id_famille, 1) AS id_famille
FROM firsts a LEFT JOIN sales_dim_family f ON a.code_famille = f.code_famille AND f.id_famille > 1
UNION ALL SELECT 1, 'INC', 'Inconnu', 1
