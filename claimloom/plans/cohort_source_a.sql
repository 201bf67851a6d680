-- uses: source_a_rows
SELECT DISTINCT patient_id
FROM (SELECT patient_id, unnest(diagnoses) AS code FROM source_a_rows)
WHERE upper(code) IN (SELECT upper(diag_code) FROM diag_code_list)
