-- uses: population_claim_codes
WITH gaps AS (
    SELECT *, claim_date - lag(claim_date) OVER (PARTITION BY patient_id ORDER BY claim_date) AS gap
    FROM (SELECT DISTINCT patient_id, claim_date FROM population_claim_codes)
    WHERE claim_date IS NOT NULL
),
numbered AS (
    SELECT
        *, sum(if(gap <= 180, 0, 1)) OVER (PARTITION BY patient_id ORDER BY claim_date) AS period
    FROM gaps
)
SELECT
    patient_id,
    CAST(period AS INTEGER) AS period_number,
    min(claim_date) AS start_date,
    max(claim_date) AS end_date,
    count(*) AS service_days
FROM numbered
GROUP BY patient_id, period
