WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, item_id, is_document,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE NOT is_document AND len(words) > 0
), windows AS (
    SELECT row_no, item_id, is_document, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[at_ + 1:at_ + width], ' ') FOR at_ IN range(len(words) - width + 1)]) AS run
    FROM worded, widths
    WHERE is_document OR width = least(len(words), 10)
), hit_words AS (
    SELECT document.row_no, item.item_id, unnest(range(document.start, document.start + document.width)) AS word_no
    FROM windows AS document JOIN windows AS item USING (run)
    WHERE document.is_document AND NOT item.is_document
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.row_no = worded.row_no
WHERE is_document
