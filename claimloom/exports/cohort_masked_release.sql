-- uses: clean_cohort_index
WITH coded AS (
    SELECT
        patient_id, CAST(claim_date - index_date AS INTEGER) AS day_offset, code_type, code,
        count(DISTINCT patient_id) OVER (PARTITION BY code_type, code) >= 11 AS is_common
    FROM population_claim_codes JOIN clean_cohort_index USING (patient_id)
    WHERE claim_date IS NOT NULL
),
grouped AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY is_common, code_type, code[:3]) >= 11 AS has_family
    FROM coded
)
SELECT DISTINCT
    sha256('release-1:' || patient_id) AS subject_id, day_offset, code_type,
    CASE WHEN is_common THEN code WHEN has_family THEN code[:3] END AS code,
    CASE WHEN is_common THEN 'full' WHEN has_family THEN 'family' ELSE 'hidden' END AS detail
FROM grouped
