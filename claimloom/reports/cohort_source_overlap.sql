-- uses: cohort_source_a, cohort_source_b, cohort_source_c
SELECT
    CASE
        WHEN patient_id IN (FROM cohort_source_a) THEN 'listed'
        WHEN patient_id IN (SELECT patient_id FROM source_a_rows) THEN 'seen'
        ELSE 'absent'
    END AS status_a,
    CASE
        WHEN patient_id IN (FROM cohort_source_b) THEN 'listed'
        WHEN patient_id IN (SELECT patient_id FROM source_b_headers) THEN 'seen'
        ELSE 'absent'
    END AS status_b,
    CASE
        WHEN patient_id IN (FROM cohort_source_c) THEN 'listed'
        WHEN patient_id IN (SELECT patient_id FROM source_c_patients) THEN 'seen'
        ELSE 'absent'
    END AS status_c,
    count(*) AS patient_count
FROM (FROM cohort_source_a UNION FROM cohort_source_b UNION FROM cohort_source_c)
WHERE patient_id IS NOT NULL
GROUP BY status_a, status_b, status_c
