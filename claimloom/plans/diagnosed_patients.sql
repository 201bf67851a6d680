-- Patients with the reported flag and a date for it, and the calendar months of history before.
-- uses: flagged_patients
SELECT
    patient_id,
    first_claim_date,
    last_claim_date,
    aml_any_init_date AS init_date,
    CAST(strftime(aml_any_init_date, '%Y%m') AS INTEGER) AS month,
    date_diff('month', first_claim_date, aml_any_init_date) AS months_before
FROM flagged_patients
WHERE aml_any = 1 AND aml_any_init_date IS NOT NULL
