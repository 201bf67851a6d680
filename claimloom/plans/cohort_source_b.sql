-- uses: source_b_headers
SELECT DISTINCT patient_id
FROM (SELECT patient_id, unnest(diagnoses) AS code FROM source_b_headers)
WHERE upper(code) IN (SELECT upper(diag_code) FROM diag_code_list)
