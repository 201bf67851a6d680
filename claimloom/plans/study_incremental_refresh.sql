-- Three full runs, each compared with the one before.
WITH first_run AS (WITH cutoff AS (SELECT DATE '2017-07-01') FROM (${flagged_patients_as_of})),
second_run AS (WITH cutoff AS (SELECT DATE '2017-10-01') FROM (${flagged_patients_as_of})),
third_run AS (${flagged_patients}),
changes AS (
    SELECT 1 AS delivery, false AS was_known, * FROM first_run
    UNION ALL
    SELECT 2, patient_id IN (SELECT patient_id FROM first_run), *
    FROM (FROM second_run EXCEPT FROM first_run)
    UNION ALL
    SELECT 3, patient_id IN (SELECT patient_id FROM second_run), *
    FROM (FROM third_run EXCEPT FROM second_run)
)
SELECT
    delivery,
    patient_id,
    if(was_known, 'updated', 'inserted') AS change,
    first_claim_date,
    claim_count,
    aml_any_init_date
FROM changes
