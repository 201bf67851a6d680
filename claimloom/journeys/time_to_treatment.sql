-- uses: clean_cohort_index, therapy_days
SELECT
    patient_id,
    index_group,
    index_date,
    day IS NOT NULL AS treated,
    day AS treatment_date,
    agents[1] AS first_agent,
    CAST(coalesce(day, last_claim_date) - index_date AS INTEGER) AS follow_up_days
FROM clean_cohort_index
LEFT JOIN (FROM therapy_days WHERE day_number = 1) USING (patient_id)
