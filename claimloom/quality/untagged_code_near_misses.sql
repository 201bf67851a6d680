-- uses: stacked_claim_codes
SELECT
    source,
    code,
    upper(regexp_replace(code, '[^A-Za-z0-9]', '', 'g')) AS reduced_code,
    count(*) AS row_count,
    count(DISTINCT patient_id) AS patient_count
FROM stacked_claim_codes
WHERE code_type = 'diag'
    AND aml_group IS NULL
    AND reduced_code <> ''
    AND reduced_code IN (
        SELECT upper(regexp_replace(diag_code, '[^A-Za-z0-9]', '', 'g')) FROM diag_code_list
    )
GROUP BY source, code
