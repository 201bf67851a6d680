-- uses: source_a_rows
SELECT
    patient_id, claim_number, claim_date, npi, primary_diagnosis, received_at,
    count(DISTINCT received_at) OVER (PARTITION BY patient_id, claim_number) AS version_count
FROM source_a_rows
WHERE patient_id IS NOT NULL AND claim_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id, claim_number
    ORDER BY
        received_at DESC,
        claim_date DESC NULLS LAST,
        npi DESC NULLS LAST,
        primary_diagnosis DESC NULLS LAST
)
