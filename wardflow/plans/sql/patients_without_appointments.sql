-- Patients no appointment refers to.
SELECT patient_id, dni, first_name, last_name FROM patients p
WHERE NOT EXISTS (SELECT 1 FROM appointments a WHERE a.patient_id = p.patient_id)
