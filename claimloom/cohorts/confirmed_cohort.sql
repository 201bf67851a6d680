-- uses: listed_diagnoses
WITH days AS (SELECT DISTINCT patient_id, claim_date FROM listed_diagnoses),
earliest AS (
    SELECT DISTINCT ON (patient_id)
        patient_id, earlier.claim_date AS index_date, later.claim_date AS confirm_date
    FROM days AS earlier
    JOIN days AS later USING (patient_id)
    WHERE later.claim_date - earlier.claim_date BETWEEN 30 AND 365
    ORDER BY patient_id, index_date, confirm_date
)
SELECT earliest.*, count(*) FILTER (claim_date < index_date) AS earlier_days
FROM earliest
JOIN days USING (patient_id)
GROUP BY ALL
