-- Every distinct appointment with its patient's and doctor's names.
SELECT a.appointment_id, p.first_name AS patient_first_name, p.last_name AS patient_last_name,
       a.date_time, a.status, d.first_name AS doctor_first_name, d.last_name AS doctor_last_name
FROM (SELECT DISTINCT * FROM appointments) a
JOIN patients p ON a.patient_id = p.patient_id
JOIN doctors d ON a.doctor_id = d.doctor_id
