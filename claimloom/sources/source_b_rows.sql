-- Every header once per charge line, or once if it has none.
-- uses: source_b_headers
SELECT
    patient_id,
    CAST(entityid AS VARCHAR) AS claim_number,
    CAST(coalesce(servicefromdate, createdate) AS DATE) AS claim_date,
    npi,
    stdchglinehcpcsprocedurecode AS procedure_1,
    dmechglinehcpcsprocedurecode AS procedure_2,
    COLUMNS('diagnosiscode_'),
    diagnoses
FROM source_b_headers
LEFT JOIN claims_detail USING (entityid)
