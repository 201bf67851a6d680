-- uses: clean_cohort_index, lines_of_therapy
WITH patients AS (
    SELECT index_group, coalesce(string_agg(regimen, '>' ORDER BY line_number), '') AS pathway
    FROM clean_cohort_index
    LEFT JOIN lines_of_therapy USING (patient_id)
    GROUP BY patient_id, index_group
)
SELECT
    index_group,
    pathway,
    count(*) AS patient_count,
    count(*) / sum(count(*)) OVER (PARTITION BY index_group) AS patient_share
FROM patients
GROUP BY index_group, pathway
