WITH latest_change AS (
  SELECT appointment_id, status FROM appointment_updates WHERE status IN ('Programada', 'Completada', 'Cancelada')
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY changed_at DESC, recorded_at DESC, status DESC) = 1),
latest_record AS (
  SELECT appointment_id, attended FROM attendance_records WHERE attended IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY recorded_at DESC, record_id DESC) = 1),
due AS (
  SELECT a.doctor_id, coalesce(c.status, a.status, '') NOT IN ('Completada', 'Cancelada') AND r.attended = false AS missed
  FROM (SELECT DISTINCT * FROM appointments WHERE date_time < TIMESTAMP '2024-01-01') a
  LEFT JOIN latest_change c USING (appointment_id) LEFT JOIN latest_record r USING (appointment_id))
SELECT d.doctor_id, count(due.doctor_id)::BIGINT AS due, count(*) FILTER (missed)::BIGINT AS no_shows,
  CASE WHEN count(due.doctor_id) > 0 THEN round(count(*) FILTER (missed)::DECIMAL(18,6) * 100 / count(due.doctor_id), 2)::DECIMAL(5,2) END AS no_show_rate
FROM doctors d LEFT JOIN due USING (doctor_id) GROUP BY d.doctor_id
