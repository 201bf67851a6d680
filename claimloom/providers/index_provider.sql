-- uses: population_claim_codes, listed_diagnoses, clean_cohort_index
WITH diagnosed AS (
    SELECT
        patient_id,
        index_date,
        min(npi) FILTER (claim_date = index_date AND npi NOT IN ('', '0000000000')) AS index_npi
    FROM clean_cohort_index
    JOIN listed_diagnoses USING (patient_id)
    GROUP BY patient_id, index_date
),
last_visits AS (
    SELECT DISTINCT ON (patient_id) patient_id, npi AS prior_npi, claim_date AS prior_date
    FROM diagnosed
    JOIN population_claim_codes USING (patient_id)
    WHERE claim_date < index_date AND npi NOT IN ('', '0000000000', coalesce(index_npi, ''))
    ORDER BY patient_id, claim_date DESC, npi
)
SELECT * FROM diagnosed LEFT JOIN last_visits USING (patient_id)
