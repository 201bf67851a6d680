-- uses: cohort_source_a, cohort_source_b
SELECT * FROM cohort_source_a UNION SELECT * FROM cohort_source_b
