WITH paid AS (
    SELECT ar_ref, dated, as_amount(dl_prixunitaire) AS price
    FROM purchase_lines
    WHERE price > 0 AND dated IS NOT NULL
    QUALIFY dl_no = max(dl_no) OVER (PARTITION BY ar_ref, dated)
)
SELECT dl_no, s.ar_ref, value AS revenue, coalesce(price, as_amount(ar_prixach)) AS unit_cost,
    CASE
        WHEN price IS NOT NULL THEN 'purchase'
        WHEN unit_cost IS NOT NULL THEN 'article'
        ELSE 'none'
    END AS cost_source,
    (value - as_amount(dl_qte) * unit_cost)::DECIMAL(38, 6) AS margin
FROM sales_lines s
ASOF LEFT JOIN paid p ON s.ar_ref = p.ar_ref AND s.dated >= p.dated
LEFT JOIN first_articles a ON s.ar_ref = a.ar_ref
