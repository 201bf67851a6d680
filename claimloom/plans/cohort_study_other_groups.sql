-- The study's stacked table, with the condition sets standing in for the code list.
WITH diag_code_list AS (
    SELECT code AS diag_code, set_name AS aml_group FROM code_sets WHERE set_role = 'condition'
),
stacked AS (${stacked_claim_codes}),
starts AS (SELECT patient_id, min(claim_date) AS first_date FROM stacked GROUP BY patient_id),
onsets AS (
    SELECT patient_id, aml_group, min(claim_date) AS init_date
    FROM stacked
    WHERE aml_group IS NOT NULL
    GROUP BY patient_id, aml_group
    HAVING count(claim_number) > 0
)
SELECT
    aml_group AS set_name,
    CAST(strftime(init_date, '%Y%m') AS INTEGER) AS month,
    count(*) AS pat_count
FROM onsets
JOIN starts USING (patient_id)
WHERE date_diff('month', first_date, init_date) > 0
GROUP BY ALL
