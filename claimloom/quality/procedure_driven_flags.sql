-- uses: stacked_claim_codes
WITH tallies AS (
    SELECT
        patient_id,
        aml_group,
        count(*) FILTER (code_type = 'diag') AS diag_rows,
        count(*) FILTER (code_type = 'proc') AS proc_rows,
        min(claim_date) FILTER (code_type = 'diag') AS first_diag_date,
        min(claim_date) FILTER (code_type = 'proc') AS first_proc_date
    FROM stacked_claim_codes
    WHERE aml_group IS NOT NULL
    GROUP BY patient_id, aml_group
)
SELECT
    patient_id,
    aml_group,
    if(diag_rows = 0, 'procedure_only', 'earlier_date') AS effect,
    * EXCLUDE (patient_id, aml_group)
FROM tallies
WHERE diag_rows = 0 OR first_proc_date < coalesce(first_diag_date, 'infinity')
