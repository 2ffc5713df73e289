WITH payloads AS (
    SELECT *, strlen(coalesce(html, '')) AS payload_bytes, max(page_id) OVER (PARTITION BY html) AS original,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, original, NULL) AS refers_to, url
FROM payloads
