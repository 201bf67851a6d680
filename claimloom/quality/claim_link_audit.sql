WITH ids (child_table, claim_id, is_parent) AS (
    SELECT 'claims_detail', entityid, true FROM claims_header
    UNION ALL SELECT 'claims_detail', entityid, false FROM claims_detail
    UNION ALL SELECT unnest(['vw_diagnosis', 'vw_serviceline']), claimid, true FROM vw_patient
    UNION ALL SELECT 'vw_diagnosis', claimid, false FROM vw_diagnosis
    UNION ALL SELECT 'vw_serviceline', claimid, false FROM vw_serviceline
),
links AS (
    SELECT
        child_table,
        claim_id,
        count(*) FILTER (is_parent) AS parent_rows,
        count(*) FILTER (NOT is_parent) AS child_rows
    FROM ids
    WHERE claim_id IS NOT NULL
    GROUP BY child_table, claim_id
)
SELECT
    child_table,
    claim_id,
    CASE WHEN parent_rows = 0 THEN 'orphan' WHEN child_rows = 0 THEN 'childless' ELSE 'multiplied' END
        AS problem,
    parent_rows,
    child_rows
FROM links
WHERE parent_rows <> 1 OR child_rows = 0
