-- uses: population_claim_codes
SELECT *
FROM population_claim_codes
JOIN (
    SELECT DISTINCT * REPLACE (upper(trim(translate(code, '.-', ''), ' ')) AS code) FROM code_sets
) USING (code_type, code)
