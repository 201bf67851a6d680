-- uses: source_a_rows, source_b_headers, source_c_patients
WITH claims (table_name, patient_id, has_id, day, received_at) AS (
    SELECT 'claim_record', patient_id, claim_number IS NOT NULL, claim_date, received_at
    FROM source_a_rows
    UNION ALL
    SELECT 'claims_header', patient_id, entityid IS NOT NULL, CAST(createdate AS DATE), received_at
    FROM source_b_headers
    UNION ALL
    SELECT
        'vw_patient',
        patient_id,
        claimid IS NOT NULL,
        CASE WHEN processdate SIMILAR TO '\d{4}-\d{2}-\d{2}' AND processdate >= '0001'
            THEN try_cast(processdate AS DATE) END,
        received_at
    FROM source_c_patients
),
judged AS (
    SELECT
        *,
        coalesce(patient_id <> '', false) AS has_patient,
        day BETWEEN DATE '2000-01-01' AND CAST(received_at AS DATE) AS is_plausible
    FROM claims
)
SELECT
    table_name,
    CAST(strftime(received_at, '%Y%m') AS INTEGER) AS load_month,
    count(*) AS row_count,
    count(*) FILTER (NOT has_patient) AS no_patient,
    count(*) FILTER (NOT has_id) AS no_claim_id,
    count(*) FILTER (day IS NULL) AS no_date,
    count(*) FILTER (NOT is_plausible) AS implausible_date,
    count(*) - count(*) FILTER (has_patient AND has_id AND is_plausible) AS rejected
FROM judged
GROUP BY table_name, load_month
