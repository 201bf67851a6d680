-- uses: source_a_rows, cohort_combined
SELECT
    patient_id, claim_number, claim_date, npi, claim_type_code,
    COLUMNS('diagnosis|principal_procedure|proc_code')
FROM source_a_rows
SEMI JOIN cohort_combined USING (patient_id)
