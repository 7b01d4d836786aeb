WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split WHERE NOT is_item)
), phrases AS (
    SELECT doc_id, place, array_to_string(words[:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
