-- uses: lower_cased_words
-- Per document, the smallest id reachable over pairs whose 4-word shingles are at least 85% alike.
WITH RECURSIVE sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        [array_to_string(words[place:place + 3], ' ') FOR place IN range(1, greatest(2, len(words) - 2))])
    END AS shingles
    FROM lower_cased_words
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached_id) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
