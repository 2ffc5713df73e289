SELECT * REPLACE (
    as_time(do_date) AS do_date, as_time(do_datelivr) AS do_datelivr, as_number(fnt_totalht) AS fnt_totalht,
    as_number(fnt_totalhtnet) AS fnt_totalhtnet, as_number(fnt_montanttotaltaxes) AS fnt_montanttotaltaxes,
    as_number(fnt_totalttc) AS fnt_totalttc, as_number(fnt_netapayer) AS fnt_netapayer
)
FROM staged_headers
