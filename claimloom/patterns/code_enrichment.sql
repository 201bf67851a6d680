-- uses: population_claim_codes, clean_cohort_index
WITH held AS (
    SELECT DISTINCT patient_id, code_type, code, index_date IS NOT NULL AS is_case
    FROM population_claim_codes
    LEFT JOIN clean_cohort_index USING (patient_id)
),
counts AS (
    SELECT
        code_type,
        code,
        count(*) FILTER (is_case) AS case_patients,
        count(*) FILTER (NOT is_case) AS other_patients,
        (SELECT count(DISTINCT patient_id) FROM held WHERE is_case) AS all_cases,
        (SELECT count(DISTINCT patient_id) FROM held WHERE NOT is_case) AS all_others
    FROM held
    GROUP BY code_type, code
)
SELECT
    * EXCLUDE (all_cases, all_others),
    (case_patients + 0.5e0) * (all_others - other_patients + 0.5e0)
        / ((all_cases - case_patients + 0.5e0) * (other_patients + 0.5e0)) AS odds_ratio
FROM counts
WHERE case_patients > 0
