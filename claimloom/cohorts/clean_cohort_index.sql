-- uses: population_claim_codes, listed_diagnoses
WITH diagnosed AS (
    SELECT
        patient_id,
        min(claim_date) AS index_date,
        first(upper(aml_group) ORDER BY claim_date, upper(aml_group)) AS index_group,
        count(DISTINCT claim_date) AS diagnosis_days
    FROM listed_diagnoses
    GROUP BY patient_id
)
SELECT diagnosed.*, min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date
FROM diagnosed
JOIN population_claim_codes USING (patient_id)
GROUP BY ALL
