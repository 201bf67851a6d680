-- The flagged patients from the rows received before the one moment in the table "cutoff".
WITH claim_record AS (FROM claim_record WHERE received_at < (FROM cutoff)),
claims_header AS (FROM claims_header WHERE received_at < (FROM cutoff)),
claims_detail AS (FROM claims_detail WHERE received_at < (FROM cutoff)),
vw_patient AS (FROM vw_patient WHERE received_at < (FROM cutoff)),
vw_diagnosis AS (FROM vw_diagnosis WHERE received_at < (FROM cutoff)),
vw_serviceline AS (FROM vw_serviceline WHERE received_at < (FROM cutoff))
SELECT * FROM (${flagged_patients})
