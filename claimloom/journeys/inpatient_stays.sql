-- Lists every covered day. Consecutive days have the same difference from their rank.
-- uses: source_a_rows
WITH bills AS (
    SELECT
        patient_id,
        claim_number,
        admission_date,
        CASE
            WHEN statement_to BETWEEN admission_date AND CAST(received_at AS DATE) THEN statement_to
            ELSE admission_date
        END AS last_day
    FROM source_a_rows
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL
),
days AS (
    SELECT *, CAST(unnest(generate_series(admission_date, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM bills
),
runs AS (
    SELECT *, day - CAST(dense_rank() OVER (PARTITION BY patient_id ORDER BY day) AS INTEGER) AS run
    FROM days
),
stays AS (
    SELECT
        patient_id,
        min(day) AS stay_start,
        max(day) AS stay_end,
        count(DISTINCT claim_number) AS claim_count
    FROM runs
    GROUP BY patient_id, run
)
SELECT *, coalesce(lead(stay_start) OVER in_order - stay_end <= 30, false) AS readmitted
FROM stays
WINDOW in_order AS (PARTITION BY patient_id ORDER BY stay_start)
