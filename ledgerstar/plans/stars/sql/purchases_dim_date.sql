WITH times AS (SELECT DISTINCT as_time(do_date) AS date_full FROM purchase_documents),
members AS (
    SELECT 1 + row_number() OVER (ORDER BY date_full) AS date_id, date_full FROM times WHERE date_full IS NOT NULL
    UNION ALL SELECT 1, TIMESTAMP '1900-01-01'
)
SELECT *, year(date_full)::INTEGER AS annee, month(date_full)::INTEGER AS mois, day(date_full)::INTEGER AS jour,
    quarter(date_full)::INTEGER AS trimestre
FROM members
