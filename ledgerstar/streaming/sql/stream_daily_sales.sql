SELECT do_date::DATE AS sale_day, fa_codefamille AS code_famille, count(*) AS line_count, total(value) AS revenue
FROM newest_lines LEFT JOIN first_articles USING (ar_ref)
WHERE extracted_at IS NOT NULL AND do_domaine = 0 AND do_date IS NOT NULL
GROUP BY ALL
