-- Each cohort patient's days with therapy from the index date on, numbered, with their agents.
-- uses: clean_cohort_index, code_set_events
SELECT
    patient_id,
    claim_date AS day,
    list(DISTINCT set_name ORDER BY set_name) AS agents,
    row_number() OVER (PARTITION BY patient_id ORDER BY claim_date) AS day_number
FROM code_set_events
JOIN clean_cohort_index USING (patient_id)
WHERE set_role = 'therapy' AND claim_date >= index_date
GROUP BY patient_id, claim_date
