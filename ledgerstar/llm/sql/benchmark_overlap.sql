WITH texts AS (
    SELECT doc_id, item_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i + 1:i + 13], ' ') FOR i IN range(greatest(len(words) - 12, 1))]) AS passage
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS place,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS hit_words, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word_no FROM runs JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
