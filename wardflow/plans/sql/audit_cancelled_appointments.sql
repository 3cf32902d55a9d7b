-- Cancelled appointments before 2023-06-01 with both full names, keyed in appointment order.
WITH r AS (
  SELECT a.appointment_id AS original_appt_id, TIMESTAMP '2024-01-01 00:00:00' AS cancel_date,
         p.first_name || ' ' || p.last_name AS patient_full_name,
         d.first_name || ' ' || d.last_name AS doctor_full_name,
         a.date_time AS scheduled_date
  FROM (SELECT DISTINCT * FROM appointments) a
  JOIN patients p ON a.patient_id = p.patient_id
  JOIN doctors d ON a.doctor_id = d.doctor_id
  WHERE a.status = 'Cancelada' AND a.date_time < TIMESTAMP '2023-06-01 00:00:00'
), ok AS (
  SELECT * FROM r WHERE NOT coalesce(length(patient_full_name) > 100 OR length(doctor_full_name) > 100, false)
)
SELECT CAST(row_number() OVER (ORDER BY original_appt_id, scheduled_date, patient_full_name, doctor_full_name) AS BIGINT) AS audit_id,
       original_appt_id, cancel_date, patient_full_name, doctor_full_name, scheduled_date
FROM ok
