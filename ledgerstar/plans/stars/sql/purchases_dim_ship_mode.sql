WITH firsts AS (
    SELECT int_expedit AS libelle, min(row_no) AS place FROM purchase_documents WHERE libelle IS NOT NULL GROUP BY ALL
),
members AS (SELECT 1 + row_number() OVER (ORDER BY place) AS mode_id, libelle FROM firsts UNION ALL SELECT 1, 'Inconnu')
SELECT mode_id, left(replace(upper(libelle), ' ', '_'), 20) AS code_expedit, libelle FROM members
