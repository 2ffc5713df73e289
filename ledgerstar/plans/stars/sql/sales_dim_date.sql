WITH times AS (SELECT DISTINCT as_time(dl_datebl) AS date_cle FROM staged_lines),
members AS (
    SELECT 1 + row_number() OVER (ORDER BY date_cle) AS dim_temps_id, date_cle FROM times WHERE date_cle IS NOT NULL
    UNION ALL SELECT 1, TIMESTAMP '1900-01-01'
)
SELECT *, year(date_cle)::INTEGER AS annee, month(date_cle)::INTEGER AS mois, day(date_cle)::INTEGER AS jour
FROM members
