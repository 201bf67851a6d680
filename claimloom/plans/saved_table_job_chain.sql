-- uses: stacked_claim_codes, flagged_patients, monthly_new_patients_by_flag, utilization_around_index
-- uses: clean_cohort_index, lines_of_therapy, treatment_pathways
SELECT table_name, row_count, CAST(coalesce(total, 0) AS BIGINT) AS control_total
FROM (
    SELECT 'stacked_claim_codes', count(*), count(DISTINCT patient_id) FROM stacked_claim_codes
    UNION ALL SELECT 'flagged_patients', count(*), sum(claim_count) FROM flagged_patients
    UNION ALL SELECT 'monthly_new_patients_by_flag', count(*), sum(pat_count) FROM monthly_new_patients_by_flag
    UNION ALL SELECT 'utilization_around_index', count(*), sum(claim_count) FROM utilization_around_index
    UNION ALL SELECT 'clean_cohort_index', count(*), sum(diagnosis_days) FROM clean_cohort_index
    UNION ALL SELECT 'lines_of_therapy', count(*), sum(therapy_days) FROM lines_of_therapy
    UNION ALL SELECT 'treatment_pathways', count(*), sum(patient_count) FROM treatment_pathways
) AS totals (table_name, row_count, total)
