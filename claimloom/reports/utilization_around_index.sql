-- uses: stacked_claim_codes, diagnosed_patients
WITH observed AS (
    SELECT CAST(month_offset AS INTEGER) AS month_offset, count(*) AS observed_patients
    FROM (SELECT *, unnest(range(-12, 13)) AS month_offset FROM diagnosed_patients)
    WHERE month_offset BETWEEN -months_before AND date_diff('month', init_date, last_claim_date)
    GROUP BY ALL
),
claims AS (
    SELECT DISTINCT
        patient_id, source, claim_number, date_diff('month', init_date, claim_date) AS month_offset
    FROM stacked_claim_codes
    JOIN diagnosed_patients USING (patient_id)
)
SELECT
    observed.month_offset,
    observed_patients,
    count(claim_number) AS claim_count,
    count(claim_number) / observed_patients AS claims_per_patient
FROM observed
LEFT JOIN claims USING (month_offset)
GROUP BY observed.month_offset, observed_patients
