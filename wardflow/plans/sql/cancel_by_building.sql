-- Scheduled appointments of doctors in Edificio C become cancelled.
SELECT a.appointment_id, a.date_time,
       CASE WHEN a.status = 'Programada' AND a.doctor_id IN (
         SELECT d.doctor_id FROM doctors d JOIN departments p ON d.department_id = p.department_id WHERE p.location = 'Edificio C'
       ) THEN 'Cancelada' ELSE a.status END AS status,
       a.patient_id, a.doctor_id, a.recorded_at
FROM (SELECT DISTINCT * FROM appointments) a
