-- uses: billed_codes, cohort_combined, cohort_source_c, cleaned_code_list, new_patients
WITH designs (design, is_pooled, is_cleaned, tagged_types) AS (
    VALUES
        ('pooled_lists', true, false, ['diag', 'proc']),
        ('cleaned_codes', false, true, ['diag', 'proc']),
        ('diagnoses_only', false, false, ['diag']),
        ('strict', true, true, ['diag'])
),
raw_diagnoses (patient_id, in_c, code) AS (
    SELECT patient_id, false, unnest(diagnoses) FROM source_a_rows
    UNION SELECT patient_id, false, unnest(diagnoses) FROM source_b_headers
    UNION SELECT patient_id, true, diagnosiscode FROM source_c_patients JOIN vw_diagnosis USING (claimid)
),
lists (is_cleaned, in_c, patient_id) AS (
    SELECT false, false, patient_id FROM cohort_combined
    UNION SELECT false, true, patient_id FROM cohort_source_c
    UNION SELECT true, in_c, patient_id FROM raw_diagnoses
    WHERE upper(trim(translate(code, '.-', ''), ' ')) IN (SELECT code FROM cleaned_code_list)
),
reported_codes (is_cleaned, spelling, aml_group) AS (
    SELECT false, diag_code, aml_group FROM diag_code_list WHERE upper(aml_group) = 'AML'
    UNION SELECT true, code, aml_group FROM cleaned_code_list WHERE upper(aml_group) = 'AML'
),
pulled AS (
    SELECT *, if(is_cleaned, upper(trim(translate(code, '.-', ''), ' ')), code) AS spelling
    FROM billed_codes
    JOIN lists USING (patient_id)
    JOIN designs USING (is_cleaned)
    WHERE code_type <> 'drug' AND (is_pooled OR in_c = (source = 'VULTURE'))
),
varied AS (
    SELECT design, patient_id, min(claim_date) FILTER (is_tagged) AS onset
    FROM (
        SELECT *, aml_group IS NOT NULL AND code_type IN tagged_types AS is_tagged
        FROM pulled
        LEFT JOIN reported_codes USING (is_cleaned, spelling)
    )
    GROUP BY design, patient_id
    HAVING count(claim_number) FILTER (is_tagged) > 0 AND date_diff('month', min(claim_date), onset) > 0
)
SELECT
    design,
    count(onset) AS new_patients,
    count(onset) - count(init_date) AS gained,
    (SELECT count(*) FROM new_patients) - count(init_date) AS lost,
    count(*) FILTER (date_diff('month', init_date, onset) <> 0) AS moved
FROM designs
LEFT JOIN varied USING (design)
LEFT JOIN new_patients USING (patient_id)
GROUP BY design
