WITH early_flags AS (WITH cutoff AS (SELECT DATE '2017-01-01') FROM (${flagged_patients_as_of})),
early AS (
    SELECT patient_id, CAST(strftime(aml_any_init_date, '%Y%m') AS INTEGER) AS month
    FROM early_flags
    WHERE aml_any = 1 AND date_diff('month', first_claim_date, aml_any_init_date) > 0
),
latest AS (SELECT patient_id, month FROM (${new_patients})),
tallies AS (
    SELECT month, 'early' AS tally FROM early
    UNION ALL SELECT month, 'final' FROM latest
    UNION ALL SELECT month, 'gained' FROM (FROM latest EXCEPT FROM early)
    UNION ALL SELECT month, 'lost' FROM (FROM early EXCEPT FROM latest)
)
SELECT
    month,
    count(*) FILTER (tally = 'early') AS early_count,
    count(*) FILTER (tally = 'final') AS final_count,
    count(*) FILTER (tally = 'gained') AS gained,
    count(*) FILTER (tally = 'lost') AS lost
FROM tallies
GROUP BY month
