-- One row per appointment: the row recorded last.
SELECT appointment_id, date_time, status, patient_id, doctor_id, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY appointment_id
                               ORDER BY recorded_at DESC, date_time DESC, status DESC NULLS LAST, patient_id DESC, doctor_id DESC) AS rn
  FROM appointments
) WHERE rn = 1
