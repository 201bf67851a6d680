-- uses: flagged_patients, flag_onsets
WITH counts AS (
    SELECT flag, CAST(strftime(init_date, '%Y%m') AS INTEGER) AS month, count(*) AS pat_count
    FROM flag_onsets
    JOIN flagged_patients USING (patient_id)
    WHERE is_set = 1 AND date_diff('month', first_claim_date, init_date) > 0
    GROUP BY ALL
)
SELECT *, CAST(sum(pat_count) OVER (PARTITION BY flag ORDER BY month) AS BIGINT) AS cumulative_count
FROM counts
