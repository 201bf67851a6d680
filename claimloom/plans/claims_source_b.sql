-- uses: source_b_rows, cohort_combined
SELECT * EXCLUDE (diagnoses) FROM source_b_rows SEMI JOIN cohort_combined USING (patient_id)
