-- Every claim header with its patient id and provider, and its slots as a list.
SELECT
    patientsuffix || patientzipcode AS patient_id,
    coalesce(renderingprovidernpi, billingprovnpi, referringprovnpi) AS npi,
    list_value(*COLUMNS('diagnosiscode_')) AS diagnoses,
    *
FROM claims_header
