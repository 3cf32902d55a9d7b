-- Appointments with the status of their latest valid change.
WITH v AS (
  SELECT DISTINCT * FROM appointment_updates
  WHERE status IN ('Programada', 'Completada', 'Cancelada') AND appointment_id IN (SELECT appointment_id FROM appointments)
), w AS (
  SELECT appointment_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY changed_at DESC, recorded_at DESC, status DESC) AS rn FROM v
  ) WHERE rn = 1
)
SELECT a.appointment_id, a.date_time, coalesce(w.status, a.status) AS status, a.patient_id, a.doctor_id, a.recorded_at
FROM (SELECT DISTINCT * FROM appointments) a LEFT JOIN w ON a.appointment_id = w.appointment_id
