-- uses: source_a_rows, new_patients
WITH active AS (
    SELECT DISTINCT
        patient_id,
        left(trim(member_adr_zip, ' '), 3) AS area,
        CAST(year(claim_date) AS INTEGER) AS claim_year
    FROM source_a_rows
    WHERE patient_id IS NOT NULL AND claim_date IS NOT NULL
),
counts AS (
    SELECT
        area,
        claim_year,
        count(*) AS active_patients,
        count(*) FILTER (year(init_date) = claim_year) AS new_patients
    FROM active
    LEFT JOIN new_patients USING (patient_id)
    GROUP BY area, claim_year
)
SELECT *, 1000 * new_patients / active_patients AS rate_per_1000 FROM counts
