-- uses: source_a_rows, source_b_headers, source_c_patients, cohort_combined, cohort_source_c
-- uses: flagged_patients, diagnosed_patients, new_patients
WITH seen AS (
    SELECT patient_id FROM source_a_rows
    UNION SELECT patient_id FROM source_b_headers
    UNION SELECT patient_id FROM source_c_patients
),
steps (step, step_name, patient_count) AS (
    SELECT 1, 'any_claim', count(patient_id) FROM seen
    UNION ALL
    SELECT 2, 'listed', count(patient_id) FROM (FROM cohort_combined UNION FROM cohort_source_c)
    UNION ALL SELECT 3, 'flagged', count(*) FROM flagged_patients
    UNION ALL SELECT 4, 'ml_any', count(ml_any) FROM flagged_patients
    UNION ALL SELECT 5, 'aml_any', count(aml_any) FROM flagged_patients
    UNION ALL SELECT 6, 'dated', count(*) FROM diagnosed_patients
    UNION ALL SELECT 7, 'new', count(*) FROM new_patients
)
SELECT *, coalesce(lag(patient_count) OVER (ORDER BY step) - patient_count, 0) AS dropped
FROM steps
