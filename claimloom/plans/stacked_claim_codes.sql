-- uses: billed_codes, cohort_combined, cohort_source_c
SELECT DISTINCT billed.*, listed.aml_group
FROM billed_codes AS billed
LEFT JOIN diag_code_list AS listed ON listed.diag_code = billed.code
WHERE billed.code_type <> 'drug'
    AND CASE source
        WHEN 'VULTURE' THEN patient_id IN (SELECT patient_id FROM cohort_source_c)
        ELSE patient_id IN (SELECT patient_id FROM cohort_combined)
    END
