-- uses: source_a_rows, source_b_headers
WITH sent (from_npi, to_npi, patient_id) AS (
    SELECT referring_pr_npi, attending_pr_npi, patient_id FROM source_a_rows
    UNION SELECT referringprovnpi, renderingprovidernpi, patient_id FROM source_b_headers
)
SELECT
    from_npi,
    to_npi,
    count(*) AS patient_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_npi) AS out_share
FROM sent
WHERE from_npi NOT IN ('', '0000000000', to_npi)
    AND to_npi NOT IN ('', '0000000000')
    AND patient_id IS NOT NULL
GROUP BY from_npi, to_npi
