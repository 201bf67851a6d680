-- uses: inpatient_stays, population_claim_codes
SELECT
    stay.patient_id,
    stay_start,
    stay_end,
    count(DISTINCT source || '/' || claim_number) AS outside_claims,
    count(DISTINCT code) FILTER (code_type = 'proc') AS procedure_codes,
    count(DISTINCT claim_date) AS service_days
FROM inpatient_stays AS stay
LEFT JOIN (FROM population_claim_codes WHERE source <> 'CONDOR') AS service
    ON service.patient_id = stay.patient_id AND claim_date BETWEEN stay_start AND stay_end
GROUP BY ALL
