-- uses: code_set_events
SELECT
    set_name,
    patient_id,
    min(claim_date) AS first_date,
    max(claim_date) AS last_date,
    count(DISTINCT claim_date) AS service_days,
    count(DISTINCT (source, claim_number)) FILTER (claim_number IS NOT NULL) AS claim_count
FROM code_set_events
GROUP BY set_name, patient_id
