-- uses: cleaned_code_list, listed_diagnoses
WITH firsts AS (
    SELECT patient_id, code, min(claim_date) AS first_date FROM listed_diagnoses GROUP BY ALL
),
compared AS (
    SELECT own.*, min(other.first_date) AS date_without
    FROM firsts AS own
    LEFT JOIN firsts AS other ON other.patient_id = own.patient_id AND other.code <> own.code
    GROUP BY ALL
)
SELECT
    code,
    count(patient_id) AS patient_count,
    count(patient_id) FILTER (date_without IS NULL) AS lost_patients,
    count(patient_id) FILTER (date_without > first_date) AS delayed_patients
FROM (SELECT DISTINCT code FROM cleaned_code_list)
LEFT JOIN compared USING (code)
GROUP BY code
