-- The distinct filled slots of all claims that have a patient.
-- uses: source_a_rows, source_b_rows, source_c_rows
WITH claims (patient_id, claim_number, claim_date, npi, source, diag, proc, drug) AS (
    SELECT patient_id, claim_number, claim_date, npi, 'CONDOR', diagnoses, procedures, []
    FROM source_a_rows
    UNION ALL
    SELECT
        patient_id, claim_number, claim_date, npi, 'ALBATROSS',
        diagnoses, [procedure_1, procedure_2], []
    FROM source_b_rows
    UNION ALL
    SELECT
        patient_id, CAST(claim_number AS VARCHAR), claim_date, '', 'VULTURE',
        [diagnosis_code_0], [procedure_1], [ndc]
    FROM source_c_rows
),
slots AS (
    SELECT * EXCLUDE (codes), unnest(codes) AS code
    FROM claims UNPIVOT (codes FOR code_type IN (diag, proc, drug))
)
SELECT DISTINCT * FROM slots WHERE patient_id IS NOT NULL AND code IS NOT NULL
