-- Grows frequent sets by one code at a time, along with the patients who have them.
-- uses: population_claim_codes
WITH held AS (SELECT DISTINCT patient_id, code FROM population_claim_codes WHERE code_type = 'diag'),
needed AS (SELECT greatest(10, count(DISTINCT patient_id) / 100) FROM held),
ones AS (
    SELECT patient_id, code FROM held QUALIFY count(*) OVER (PARTITION BY code) >= (FROM needed)
),
twos AS (
    SELECT patient_id, x.code AS a, y.code AS b
    FROM ones AS x
    JOIN ones AS y USING (patient_id)
    WHERE x.code < y.code
    QUALIFY count(*) OVER (PARTITION BY x.code, y.code) >= (FROM needed)
),
threes AS (
    SELECT patient_id, a, x.b, y.b AS c
    FROM twos AS x
    JOIN twos AS y USING (patient_id, a)
    WHERE x.b < y.b
    QUALIFY count(*) OVER (PARTITION BY a, x.b, y.b) >= (FROM needed)
),
fours AS (
    SELECT a, b, x.c, y.c AS d
    FROM threes AS x
    JOIN threes AS y USING (patient_id, a, b)
    WHERE x.c < y.c
    QUALIFY count(*) OVER (PARTITION BY a, b, x.c, y.c) >= (FROM needed)
),
found (codes) AS (
    SELECT [a, b] FROM twos
    UNION ALL SELECT [a, b, c] FROM threes
    UNION ALL SELECT [a, b, c, d] FROM fours
)
SELECT codes, CAST(len(codes) AS INTEGER) AS set_size, count(*) AS patient_count
FROM found
GROUP BY codes
