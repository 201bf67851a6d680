-- uses: population_claim_codes
WITH onsets AS (
    SELECT
        patient_id, code_type, code, min(claim_date) AS onset,
        min(min(claim_date)) OVER (PARTITION BY patient_id) AS since,
        max(max(claim_date)) OVER (PARTITION BY patient_id) AS until
    FROM population_claim_codes
    WHERE claim_date IS NOT NULL
    GROUP BY patient_id, code_type, code
),
exposures AS (
    SELECT
        patient_id, code_type AS exposure_type, code AS exposure_code, onset AS started,
        count(*) OVER (PARTITION BY code_type, code) AS exposed_patients
    FROM onsets
    WHERE code_type <> 'diag' AND onset - since >= 180 AND until - onset >= 180
)
SELECT
    exposure_type, exposure_code, code AS diagnosis_code, exposed_patients,
    count(*) FILTER (onset > started) AS after_patients,
    count(*) FILTER (onset < started) AS before_patients,
    (after_patients + 0.5) / (before_patients + 0.5) AS sequence_ratio
FROM exposures JOIN onsets USING (patient_id)
WHERE code_type = 'diag' AND abs(onset - started) BETWEEN 1 AND 180
GROUP BY exposure_type, exposure_code, code, exposed_patients
HAVING count(*) >= 5
