-- uses: population_claim_codes, clean_cohort_index, code_set_events
WITH found AS (
    SELECT patient_id, list(DISTINCT set_name ORDER BY set_name) AS names
    FROM code_set_events
    JOIN clean_cohort_index USING (patient_id)
    WHERE set_role = 'condition' AND index_date - claim_date BETWEEN 1 AND 365
    GROUP BY patient_id
),
visits AS (
    SELECT patient_id, count(DISTINCT claim_date) AS days
    FROM population_claim_codes
    JOIN clean_cohort_index USING (patient_id)
    WHERE index_date - claim_date BETWEEN 1 AND 365
    GROUP BY patient_id
)
SELECT
    patient_id,
    index_date,
    coalesce(names, []) AS conditions,
    CAST(coalesce(len(names), 0) AS INTEGER) AS condition_count,
    coalesce(days, 0) AS baseline_days,
    index_date - first_claim_date >= 365 AS full_year
FROM clean_cohort_index
LEFT JOIN found USING (patient_id)
LEFT JOIN visits USING (patient_id)
