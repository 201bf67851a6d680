-- uses: population_claim_codes
WITH reports AS (
    SELECT DISTINCT patient_id, claim_date, code, source, claim_number
    FROM population_claim_codes
    WHERE code_type = 'proc' AND claim_date IS NOT NULL
)
SELECT
    patient_id,
    claim_date,
    code,
    list(DISTINCT source ORDER BY source) AS sources,
    count(claim_number) AS claim_count,
    count(claim_number) > count(DISTINCT claim_number) AS same_number
FROM reports
GROUP BY patient_id, claim_date, code
HAVING count(DISTINCT source) > 1
