-- uses: stacked_claim_codes
WITH tagged AS (
    SELECT *, CAST(year(claim_date) AS INTEGER) AS claim_year, source || '/' || claim_number AS claim
    FROM stacked_claim_codes
    WHERE aml_group IS NOT NULL
)
SELECT
    CAST(grouping(source, aml_group, claim_year) AS INTEGER) AS total_level,
    source,
    aml_group,
    claim_year,
    count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT claim) AS claim_count
FROM tagged
GROUP BY CUBE (source, aml_group, claim_year)
HAVING count(*) > 0
