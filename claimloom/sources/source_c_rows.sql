-- Every complete claim once per combination of a diagnosis and a service line.
-- uses: source_c_patients
WITH complete AS (
    SELECT DISTINCT patient_id, claimid, processdate AS filed_on
    FROM source_c_patients
    WHERE COLUMNS(['patient_id', 'claimid', 'processdate']) IS NOT NULL
),
combined AS (
    SELECT
        patient_id, claimid, diagnosiscode, drugcode, procedurecode,
        list_filter([servicestart, processdate, filed_on], lambda text: text <> 'NULL')[1] AS day
    FROM complete
    LEFT JOIN vw_diagnosis USING (claimid)
    LEFT JOIN vw_serviceline USING (claimid)
)
SELECT
    patient_id,
    claimid AS claim_number,
    CASE WHEN day SIMILAR TO '\d{4}-\d{2}-\d{2}' AND day >= '0001' THEN try_cast(day AS DATE) END
        AS claim_date,
    upper(trim(diagnosiscode, ' ')) AS diagnosis_code_0,
    drugcode AS ndc,
    upper(trim(procedurecode, ' ')) AS procedure_1
FROM combined
