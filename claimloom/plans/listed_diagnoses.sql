-- uses: population_claim_codes, cleaned_code_list
SELECT *
FROM population_claim_codes
JOIN cleaned_code_list USING (code)
WHERE code_type = 'diag' AND claim_date IS NOT NULL
