WITH sold AS (
    SELECT year(dated)::INTEGER AS annee, fa_codefamille AS code_famille, month(dated)::INTEGER AS mois, ct_num, value
    FROM sales_lines LEFT JOIN first_articles USING (ar_ref)
)
SELECT (3 - grouping(annee) - grouping(code_famille) - grouping(mois))::INTEGER AS detail_level, annee, code_famille,
    mois, count(*) AS line_count, count(DISTINCT ct_num) AS customer_count, total(value) AS revenue
FROM sold
GROUP BY ROLLUP (annee, code_famille, mois)
HAVING count(*) > 0
