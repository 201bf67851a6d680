-- uses: source_c_patients
SELECT DISTINCT patient_id
FROM source_c_patients
WHERE claimid IN (
    SELECT claimid
    FROM vw_diagnosis
    WHERE replace(upper(trim(diagnosiscode, ' ')), '.', '') IN (SELECT diag_code FROM diag_code_list)
)
