-- Staged lines of the base export and of all extracts as they are stored, with their exact value.
SELECT
    * REPLACE (
        as_time(do_date) AS do_date, as_time(dl_datebc) AS dl_datebc, as_time(dl_datebl) AS dl_datebl,
        as_time(dl_datepl) AS dl_datepl, as_number(dl_qte) AS dl_qte, as_integer(dl_qtebc) AS dl_qtebc,
        as_number(dl_prixunitaire) AS dl_prixunitaire, as_number(dl_montantht) AS dl_montantht
    ),
    as_amount(v.dl_montantht) AS value
FROM line_versions v
