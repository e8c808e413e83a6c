WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark
), split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[place : place + 9] FOR place IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM split WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[place : place + size - 1] FOR place IN range(1, len(words) - size + 2)]) AS passage
    FROM split, (SELECT DISTINCT size FROM item_windows) WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM document_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE NOT is_item
