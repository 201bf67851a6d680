-- uses: stacked_claim_codes
WITH volumes AS (
    SELECT
        npi,
        count(DISTINCT patient_id) AS patient_count,
        count(DISTINCT source || '/' || claim_number) AS claim_count
    FROM stacked_claim_codes
    WHERE code_type = 'diag' AND aml_group IS NOT NULL AND npi NOT IN ('', '0000000000')
    GROUP BY npi
)
SELECT
    *,
    1 + count(*) OVER busier AS provider_rank,
    CAST(10 - 10 * coalesce(sum(patient_count) OVER busier, 0) // sum(patient_count) OVER () AS INT)
        AS decile
FROM volumes
WINDOW busier AS (ORDER BY patient_count RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
