WITH revenues AS (
    SELECT ct_num, total(value) AS revenue FROM sales_lines WHERE ct_num IS NOT NULL GROUP BY ct_num HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(revenue) OVER best_first AS reached,
        sum(revenue) OVER () AS overall
    FROM revenues
    WINDOW best_first AS (ORDER BY revenue DESC, ct_num)
)
SELECT ct_num, ct_intitule AS raison_sociale, revenue, rank_no, reached::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE
        WHEN (reached - revenue) * 100 < overall * 80 THEN 'A'
        WHEN (reached - revenue) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked LEFT JOIN first_accounts USING (ct_num)
