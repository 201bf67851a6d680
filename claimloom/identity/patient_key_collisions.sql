WITH parts (token, zip) AS (
    SELECT trim(patient_suffix, ' '), trim(member_adr_zip, ' ') FROM claim_record
    UNION ALL SELECT patientsuffix, patientzipcode FROM claims_header
    UNION ALL SELECT coalesce(key1, key2, key3), trim(zip3, ' ') FROM vw_patient
)
SELECT
    token || zip AS patient_id,
    count(DISTINCT token) AS pair_count,
    list(DISTINCT token ORDER BY token) AS tokens,
    count(*) AS row_count
FROM parts
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING pair_count > 1
