-- uses: diagnosed_patients
WITH spans AS (
    SELECT date_trunc('month', init_date) AS entered, date_trunc('month', last_claim_date) AS exited
    FROM diagnosed_patients
)
SELECT
    CAST(strftime(present, '%Y%m') AS INTEGER) AS month,
    count(*) AS prevalent_count,
    count(*) FILTER (present = entered) AS entering_count,
    count(*) FILTER (present = exited) AS leaving_count
FROM (SELECT *, unnest(generate_series(entered, exited, INTERVAL 1 MONTH)) AS present FROM spans)
GROUP BY present
