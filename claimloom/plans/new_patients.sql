-- uses: diagnosed_patients
SELECT patient_id, init_date, month FROM diagnosed_patients WHERE months_before > 0
