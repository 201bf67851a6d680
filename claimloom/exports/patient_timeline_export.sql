-- uses: stacked_claim_codes
SELECT
    patient_id,
    claim_date,
    list_sort(list_distinct(list(source))) AS sources,
    list_sort(list_distinct(list(if(code_type = 'diag', code, NULL)))) AS diag_codes,
    list_sort(list_distinct(list(if(code_type = 'proc', code, NULL)))) AS proc_codes,
    list_sort(list_distinct(list(aml_group))) AS aml_groups
FROM stacked_claim_codes
GROUP BY patient_id, claim_date
