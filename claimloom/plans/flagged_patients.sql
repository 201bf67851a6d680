-- uses: stacked_claim_codes, flag_onsets
WITH totals AS (
    SELECT
        patient_id,
        min(claim_date) AS first_claim_date,
        max(claim_date) AS last_claim_date,
        count(*) AS claim_count,
        count(DISTINCT claim_number) FILTER (code_type = 'diag') AS dx_claim_count,
        count(DISTINCT claim_number) FILTER (code_type = 'proc') AS px_claim_count
    FROM stacked_claim_codes
    GROUP BY patient_id
),
flags AS (
    PIVOT flag_onsets
    ON flag IN ('ml_any', 'aml_any', 'aml', 'aml_abn', 'aml_dysp', 'other_ml', 'unspec_ml')
    USING first(is_set) AS is_set, first(init_date) AS init_date
    GROUP BY patient_id
)
SELECT
    totals.*,
    ml_any_is_set AS ml_any, ml_any_init_date,
    aml_any_is_set AS aml_any, aml_any_init_date,
    aml_is_set AS aml, aml_init_date,
    aml_abn_is_set AS aml_abn, aml_abn_init_date,
    aml_dysp_is_set AS aml_dysp, aml_dysp_init_date AS aml_init_dysp_date,
    other_ml_is_set AS other_ml, other_ml_init_date,
    unspec_ml_is_set AS unspec_ml, unspec_ml_init_date
FROM totals
LEFT JOIN flags USING (patient_id)
