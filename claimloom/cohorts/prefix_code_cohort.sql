-- uses: population_claim_codes, cleaned_code_list
SELECT
    patient_id,
    aml_group,
    min(claim_date) AS first_date,
    count(DISTINCT billed.code) AS code_count,
    NOT bool_or(billed.code = listed.code) AS prefix_only
FROM population_claim_codes AS billed
JOIN cleaned_code_list AS listed ON starts_with(billed.code, listed.code)
WHERE code_type = 'diag' AND listed.code NOT IN ('', 'NULL')
GROUP BY patient_id, aml_group
