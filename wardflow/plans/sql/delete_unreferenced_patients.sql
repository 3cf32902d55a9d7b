-- Patients referenced by an appointment or an admission.
SELECT * FROM patients
WHERE patient_id IN (SELECT patient_id FROM appointments) OR patient_id IN (SELECT patient_id FROM admissions)
