-- uses: source_c_rows, cohort_source_c
SELECT * FROM source_c_rows SEMI JOIN cohort_source_c USING (patient_id)
