-- Per document, the words inside 10-word windows of benchmark items, or inside whole shorter items.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS text_number
    FROM texts
), words AS (
    SELECT kind, id, text_number, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), stretches AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), windows AS (
    SELECT id AS item_id, ahead AS passage FROM stretches
    WHERE kind = 'item' AND len(ahead) = least(10, n_words)
), candidates AS (
    SELECT id AS doc_id, place, ahead[1:width] AS passage
    FROM stretches JOIN (SELECT DISTINCT len(passage) AS width FROM windows) ON width <= len(ahead)
    WHERE kind = 'document'
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + len(passage))) AS hit
    FROM candidates JOIN windows USING (passage)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE kind = 'document'
GROUP BY id
