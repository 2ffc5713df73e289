WITH RECURSIVE walked (ct_num, ultimate_payer, hops, status) AS (
    SELECT a.ct_num, a.ct_num, 0, if(a.ct_numpayeur != a.ct_num, 'dangling', 'resolved')
    FROM first_accounts a ANTI JOIN first_accounts p ON a.ct_numpayeur = p.ct_num AND a.ct_num != p.ct_num
    UNION ALL
    SELECT a.ct_num, ultimate_payer, hops + 1, status
    FROM first_accounts a JOIN walked w ON a.ct_numpayeur = w.ct_num AND a.ct_num != w.ct_num
)
SELECT ct_num, ultimate_payer, hops, coalesce(status, 'loop') AS status
FROM first_accounts LEFT JOIN walked USING (ct_num)
