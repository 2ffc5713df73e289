SELECT dl_no, l.ct_num, do_date, version_no, ct_intitule, ct_ville
FROM newest_lines l
LEFT JOIN account_history h ON l.ct_num = h.ct_num
    AND do_date >= coalesce(valid_from, TIMESTAMP '-infinity') AND do_date < coalesce(valid_to, TIMESTAMP 'infinity')
