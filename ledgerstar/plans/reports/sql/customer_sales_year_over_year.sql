WITH years AS (
    SELECT ct_num, year(dated)::INTEGER AS annee, total(value) AS amount
    FROM sales_lines
    WHERE ct_num IS NOT NULL AND dated IS NOT NULL
    GROUP BY ALL
),
shifted AS (SELECT ct_num, annee + 1 AS annee, amount AS earlier FROM years)
SELECT ct_num, annee, coalesce(amount, 0) AS revenue, coalesce(earlier, 0) AS previous_revenue,
    CASE WHEN earlier > 0 THEN (revenue - earlier)::DOUBLE / earlier::DOUBLE END AS growth,
    CASE WHEN amount IS NULL THEN 'lost' WHEN earlier IS NULL THEN 'gained' ELSE 'kept' END AS status
FROM years FULL JOIN shifted USING (ct_num, annee)
WHERE annee <= (SELECT max(annee) FROM years)
