-- Completed and cancelled appointments before 2023-04-01, stamped with the archive time.
SELECT appointment_id, date_time, status, patient_id, doctor_id, TIMESTAMP '2024-01-01 00:00:00' AS archived_at
FROM (SELECT DISTINCT * FROM appointments)
WHERE date_time < TIMESTAMP '2023-04-01 00:00:00' AND status IN ('Completada', 'Cancelada')
