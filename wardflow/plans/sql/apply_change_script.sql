WITH offers AS (
  SELECT room_number, arg_max(room_type, (received_at, change_id)) AS room_type FROM room_updates
  WHERE room_type IN ('General', 'UCI', 'Privada') AND daily_rate >= 0 AND length(room_number) <= 10 GROUP BY room_number),
intensive AS (SELECT room_id FROM rooms r LEFT JOIN offers o USING (room_number) WHERE coalesce(o.room_type, r.room_type) = 'UCI'),
admitted AS (SELECT patient_id FROM admissions WHERE admission_date > TIMESTAMP '2023-10-01' AND room_id IN (SELECT room_id FROM intensive)),
located AS (SELECT doctor_id, location FROM doctors JOIN departments USING (department_id)),
cancelled AS (
  SELECT appointment_id, date_time, location,
    CASE WHEN a.status = 'Programada' AND (coalesce(location, '') = 'Edificio C' OR patient_id IN (SELECT patient_id FROM admitted))
      THEN 'Cancelada' ELSE a.status END AS status
  FROM (SELECT DISTINCT * FROM appointments) a LEFT JOIN located USING (doctor_id))
SELECT appointment_id, status,
  CASE WHEN status = 'Cancelada' AND location = 'Edificio D' THEN 'deleted'
    WHEN status IN ('Completada', 'Cancelada') AND date_time < TIMESTAMP '2023-04-01' THEN 'archived' ELSE 'live' END AS place
FROM cancelled
