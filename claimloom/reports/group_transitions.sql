-- uses: stacked_claim_codes
WITH entries AS (
    SELECT patient_id, upper(aml_group) AS disease, min(claim_date) AS entered
    FROM stacked_claim_codes
    WHERE code_type = 'diag' AND aml_group IS NOT NULL AND claim_date IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT
        lag(disease) OVER in_order AS from_group,
        disease AS to_group,
        entered - lag(entered) OVER in_order AS days
    FROM entries
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY entered, disease)
)
SELECT from_group, to_group, count(*) AS patient_count, median(days) AS median_days
FROM moves
WHERE from_group IS NOT NULL
GROUP BY from_group, to_group
