-- Each known patient's most recent appointment.
SELECT patient_id, appointment_id, date_time, status, doctor_id FROM (
  SELECT a.*, row_number() OVER (PARTITION BY a.patient_id ORDER BY a.date_time DESC, a.appointment_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM appointments) a
  WHERE a.patient_id IN (SELECT patient_id FROM patients)
) WHERE rn = 1
