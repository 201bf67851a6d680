-- Every wide claim record with its patient id, date and provider, and its slots as lists.
SELECT
    trim(patient_suffix, ' ') || trim(member_adr_zip, ' ') AS patient_id,
    coalesce(statement_from, admission_date, statement_to) AS claim_date,
    coalesce(attending_pr_npi, billing_pr_npi, referring_pr_npi) AS npi,
    list_value(*COLUMNS('diagnosis')) AS diagnoses,
    list_value(*COLUMNS('procedure|proc_code')) AS procedures,
    *
FROM claim_record
