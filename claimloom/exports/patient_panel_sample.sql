-- uses: source_a_rows, source_b_headers, source_c_patients
WITH b_claims AS (SELECT DISTINCT patient_id, entityid FROM source_b_headers),
c_claims AS (SELECT DISTINCT patient_id, claimid FROM source_c_patients),
all_rows (patient_id, kind) AS (
    SELECT patient_id, 'record' FROM source_a_rows
    UNION ALL SELECT patient_id, 'header' FROM source_b_headers
    UNION ALL SELECT patient_id, 'patient' FROM source_c_patients
    UNION ALL SELECT patient_id, 'line' FROM b_claims JOIN claims_detail USING (entityid)
    UNION ALL SELECT patient_id, 'line' FROM c_claims JOIN vw_diagnosis USING (claimid)
    UNION ALL SELECT patient_id, 'line' FROM c_claims JOIN vw_serviceline USING (claimid)
)
SELECT
    patient_id,
    count(*) FILTER (kind = 'record') AS record_rows,
    count(*) FILTER (kind = 'header') AS header_rows,
    count(*) FILTER (kind = 'patient') AS patient_rows,
    count(*) FILTER (kind = 'line') AS line_rows
FROM all_rows
WHERE CAST('0x' || left(sha256(patient_id), 8) AS BIGINT) % 20 = 0
GROUP BY patient_id
