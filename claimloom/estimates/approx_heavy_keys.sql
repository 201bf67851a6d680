-- uses: source_a_rows
SELECT key_kind, key_value, count(*) AS row_estimate
FROM (SELECT patient_id AS patient, billing_pr_npi AS biller FROM source_a_rows)
    UNPIVOT (key_value FOR key_kind IN (patient, biller))
GROUP BY key_kind, key_value
HAVING 200 * count(*) >= (SELECT count(*) FROM claim_record)
