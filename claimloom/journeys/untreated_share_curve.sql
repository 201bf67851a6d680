-- uses: time_to_treatment
WITH events AS (
    SELECT index_group, follow_up_days, count(*) AS treated_count
    FROM time_to_treatment
    WHERE treated
    GROUP BY ALL
),
steps AS (
    SELECT index_group, events.follow_up_days, count(*) AS at_risk, treated_count
    FROM events
    JOIN time_to_treatment AS patient USING (index_group)
    WHERE patient.follow_up_days >= events.follow_up_days
    GROUP BY ALL
)
SELECT *, product(1 - treated_count / at_risk) OVER so_far AS untreated_share
FROM steps
WINDOW so_far AS (PARTITION BY index_group ORDER BY follow_up_days)
