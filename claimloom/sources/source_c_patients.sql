-- Every row of the patient view with its patient id.
SELECT coalesce(key1, key2, key3) || trim(zip3, ' ') AS patient_id, *
FROM vw_patient
