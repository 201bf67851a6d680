-- One more row of nulls per table, which is not counted, keeps the slots of an empty table.
-- uses: cleaned_code_list
WITH padded_records AS (FROM claim_record UNION ALL BY NAME SELECT NULL AS received_at),
padded_headers AS (FROM claims_header UNION ALL BY NAME SELECT NULL AS received_at),
padded_details AS (FROM claims_detail UNION ALL BY NAME SELECT NULL AS received_at),
padded_diagnoses AS (FROM vw_diagnosis UNION ALL BY NAME SELECT NULL AS received_at),
padded_services AS (FROM vw_serviceline UNION ALL BY NAME SELECT NULL AS received_at),
cells (table_name, slot, code) AS (
    SELECT 'claim_record', slot, code
    FROM padded_records UNPIVOT INCLUDE NULLS (code FOR slot IN (COLUMNS('diagnosis|proc')))
    UNION ALL
    SELECT 'claims_header', slot, code
    FROM padded_headers UNPIVOT INCLUDE NULLS (code FOR slot IN (COLUMNS('diagnosis')))
    UNION ALL
    SELECT 'claims_detail', slot, code
    FROM padded_details UNPIVOT INCLUDE NULLS (code FOR slot IN (COLUMNS('procedure')))
    UNION ALL SELECT 'vw_diagnosis', 'diagnosiscode', diagnosiscode FROM padded_diagnoses
    UNION ALL SELECT 'vw_serviceline', 'procedurecode', procedurecode FROM padded_services
)
SELECT
    table_name,
    slot,
    count(*) - 1 AS row_count,
    count(code) AS filled_count,
    count(DISTINCT code) AS distinct_codes,
    count(*) FILTER (code IN (SELECT diag_code FROM diag_code_list)) AS exact_hits,
    count(*) FILTER (
        upper(trim(translate(code, '.-', ''), ' ')) IN (SELECT code FROM cleaned_code_list)
    ) AS clean_hits
FROM cells
GROUP BY table_name, slot
