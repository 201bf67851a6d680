-- uses: population_claim_codes, clean_cohort_index
WITH cohort AS (SELECT *, count(*) OVER (PARTITION BY index_group) AS size FROM clean_cohort_index),
counts AS (
    SELECT index_group, size, code_type, code, count(DISTINCT patient_id) AS patient_count
    FROM population_claim_codes
    JOIN cohort USING (patient_id)
    WHERE claim_date - index_date BETWEEN 0 AND 180
    GROUP BY ALL
)
SELECT
    index_group,
    code_type,
    CAST(row_number() OVER commonest AS INTEGER) AS code_rank,
    code,
    patient_count,
    patient_count / size AS patient_share
FROM counts
WINDOW commonest AS (PARTITION BY index_group, code_type ORDER BY patient_count DESC, code)
QUALIFY code_rank <= 20
