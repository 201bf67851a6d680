-- Per patient and flag: 1 if a numbered claim raises it, and its first date.
-- uses: stacked_claim_codes
WITH raised AS (
    SELECT
        *,
        unnest([
            'ml_any',
            CASE WHEN upper(aml_group) = 'AML' THEN 'aml_any' END,
            CASE WHEN aml_group IN ('AML', 'AML_ABN', 'AML_DYSP', 'OTHER_ML', 'UNSPEC_ML')
                THEN lower(aml_group) END
        ]) AS flag
    FROM stacked_claim_codes
    WHERE aml_group IS NOT NULL
)
SELECT
    patient_id,
    flag,
    max(1) FILTER (claim_number IS NOT NULL) AS is_set,
    min(claim_date) AS init_date
FROM raised
WHERE flag IS NOT NULL
GROUP BY patient_id, flag
