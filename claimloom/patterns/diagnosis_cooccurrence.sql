-- uses: population_claim_codes
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS claims
    FROM (
        SELECT DISTINCT source, patient_id, claim_number, code
        FROM population_claim_codes
        WHERE code_type = 'diag' AND claim_number IS NOT NULL
    )
)
SELECT
    a.code AS code_a,
    b.code AS code_b,
    count(*) AS pair_claims,
    a.claims AS claims_a,
    b.claims AS claims_b,
    count(*) * (SELECT count(DISTINCT (source, patient_id, claim_number)) FROM held)
        / (a.claims * b.claims) AS lift
FROM held AS a
JOIN held AS b USING (source, patient_id, claim_number)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.claims, b.claims
HAVING count(*) >= 5
