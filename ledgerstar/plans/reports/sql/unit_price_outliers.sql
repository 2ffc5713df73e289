WITH priced AS (
    SELECT dl_no, ar_ref, ct_num, as_amount(dl_prixunitaire) AS unit_price FROM sales_lines WHERE unit_price > 0
),
medians AS (
    SELECT ar_ref, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price, count(*) AS article_lines
    FROM priced
    GROUP BY ar_ref
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (ar_ref)
WHERE article_lines >= 5 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
