WITH RECURSIVE cells AS (
    SELECT row_id, key_name, trim(text, ' ') AS token, key_name || ':' || token AS node
    FROM (SELECT row_number() OVER () AS row_id, * FROM (SELECT DISTINCT key1, key2, key3 FROM vw_patient))
        UNPIVOT (text FOR key_name IN (key1, key2, key3))
    WHERE upper(token) <> 'NULL' AND trim(token, '0') <> ''
),
links AS (
    SELECT DISTINCT node, unnest(neighbours) AS neighbour
    FROM (SELECT node, list(node) OVER (PARTITION BY row_id) AS neighbours FROM cells)
),
reached (key_name, token, node) AS (
    SELECT key_name, token, node FROM cells
    UNION
    SELECT key_name, token, neighbour FROM reached JOIN links USING (node)
)
SELECT key_name, token, min(node) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY key_name, token
