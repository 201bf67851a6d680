-- uses: billed_codes
SELECT DISTINCT *
FROM (
    SELECT * REPLACE (nullif(npi, '') AS npi, upper(trim(translate(code, '.-', ''), ' ')) AS code)
    FROM billed_codes
)
WHERE code NOT IN ('', 'NULL')
