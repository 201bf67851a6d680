-- uses: patient_identity_clusters, clean_cohort_index
WITH RECURSIVE formed (key_name, text, zip) AS (
    SELECT 'key1', trim(patient_suffix, ' '), trim(member_adr_zip, ' ') FROM claim_record
    UNION ALL SELECT 'key1', patientsuffix, patientzipcode FROM claims_header
    UNION ALL SELECT
        CASE WHEN key1 IS NOT NULL THEN 'key1' WHEN key2 IS NOT NULL THEN 'key2' ELSE 'key3' END,
        coalesce(key1, key2, key3), trim(zip3, ' ')
    FROM vw_patient
),
holders AS (
    SELECT DISTINCT text || zip AS patient_id, coalesce(cluster_id, key_name || ':' || token) AS identity
    FROM (SELECT *, trim(text, ' ') AS token FROM formed)
    LEFT JOIN patient_identity_clusters USING (key_name, token)
    WHERE zip IS NOT NULL AND upper(token) <> 'NULL' AND trim(token, '0') <> ''
),
reached (origin, patient_id) AS (
    SELECT patient_id, patient_id FROM clean_cohort_index
    UNION
    SELECT origin, other.patient_id
    FROM reached JOIN holders USING (patient_id) JOIN holders AS other USING (identity)
),
members AS (
    SELECT DISTINCT min(patient_id) OVER (PARTITION BY origin) AS person_id, patient_id FROM reached
),
indexed AS (
    SELECT
        person_id,
        min(claim_date) AS index_date,
        first(upper(aml_group) ORDER BY claim_date, upper(aml_group)) AS index_group,
        count(DISTINCT claim_date) AS diagnosis_days
    FROM listed_diagnoses JOIN members USING (patient_id)
    GROUP BY person_id
),
spans AS (
    SELECT person_id, min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date
    FROM population_claim_codes JOIN members USING (patient_id)
    GROUP BY person_id
),
new_alone AS (
    SELECT patient_id, index_date AS own_date FROM clean_cohort_index
    WHERE date_diff('month', first_claim_date, index_date) > 0
)
SELECT
    person_id, list(patient_id ORDER BY patient_id) AS patient_ids,
    index_date, index_group, diagnosis_days, first_claim_date, last_claim_date,
    date_diff('month', first_claim_date, index_date) > 0 AS is_new,
    count(own_date) AS new_ids, count(*) FILTER (own_date > index_date) AS false_new_ids
FROM members JOIN indexed USING (person_id) JOIN spans USING (person_id) LEFT JOIN new_alone USING (patient_id)
GROUP BY person_id, index_date, index_group, diagnosis_days, first_claim_date, last_claim_date
