WITH sold AS (SELECT *, as_amount(dl_qte) AS units FROM sales_lines WHERE ct_num IS NOT NULL AND ar_ref IS NOT NULL),
sums AS (
    SELECT ct_num, ar_ref, count(*) AS line_count, total(units) AS quantity, total(value) AS revenue
    FROM sold GROUP BY ALL
)
SELECT ct_num, (row_number() OVER (PARTITION BY ct_num ORDER BY revenue DESC, ar_ref))::INTEGER AS rank_no, ar_ref,
    ar_design, line_count, quantity, revenue
FROM sums LEFT JOIN first_articles USING (ar_ref)
QUALIFY rank_no <= 5
