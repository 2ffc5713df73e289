SELECT year(do_date)::INTEGER AS annee, month(do_date)::INTEGER AS mois, ct_num, count(*) AS line_count,
    total(value) AS revenue
FROM newest_lines
WHERE do_domaine = 0
GROUP BY ALL
