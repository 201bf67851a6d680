-- uses: source_a_rows, source_b_rows, source_c_rows, cohort_combined, cohort_source_c
WITH claims AS (
    SELECT patient_id, 'CONDOR' AS source, claim_number, claim_date FROM source_a_rows
    UNION ALL
    SELECT patient_id, 'ALBATROSS', claim_number, claim_date FROM source_b_rows
    UNION ALL
    SELECT patient_id, 'VULTURE', CAST(claim_number AS VARCHAR), claim_date FROM source_c_rows
)
SELECT
    claims.patient_id,
    source,
    count(DISTINCT claim_number) AS claim_count,
    min(claim_date) AS first_claim_date,
    max(claim_date) AS last_claim_date,
    if(source = 'VULTURE', on_c.patient_id, on_combined.patient_id) IS NULL AS missed
FROM claims
LEFT JOIN cohort_combined AS on_combined ON on_combined.patient_id = claims.patient_id
LEFT JOIN cohort_source_c AS on_c ON on_c.patient_id = claims.patient_id
WHERE coalesce(on_combined.patient_id, on_c.patient_id) IS NOT NULL
GROUP BY ALL
