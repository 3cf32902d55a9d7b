-- Scheduled appointments of patients admitted to an intensive care room after 2023-10-01 become cancelled.
SELECT a.appointment_id, a.date_time,
       CASE WHEN a.status = 'Programada' AND a.patient_id IN (
         SELECT x.patient_id FROM admissions x JOIN rooms r ON x.room_id = r.room_id
         WHERE r.room_type = 'UCI' AND x.admission_date > TIMESTAMP '2023-10-01 00:00:00'
       ) THEN 'Cancelada' ELSE a.status END AS status,
       a.patient_id, a.doctor_id, a.recorded_at
FROM (SELECT DISTINCT * FROM appointments) a
