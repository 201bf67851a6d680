-- uses: source_a_rows, source_b_headers
WITH panels AS (
    SELECT *, count(*) OVER (PARTITION BY npi) AS size
    FROM (SELECT npi, patient_id FROM source_a_rows UNION SELECT npi, patient_id FROM source_b_headers)
    WHERE npi NOT IN ('', '0000000000') AND patient_id IS NOT NULL
)
SELECT
    a.npi AS npi_a,
    b.npi AS npi_b,
    count(*) AS shared_patients,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM panels AS a
JOIN panels AS b USING (patient_id)
WHERE a.npi < b.npi
GROUP BY a.npi, b.npi, a.size, b.size
HAVING count(*) >= 3
