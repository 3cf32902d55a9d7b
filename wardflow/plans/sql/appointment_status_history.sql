WITH changes AS (
  SELECT appointment_id, changed_at, status FROM appointment_updates
  WHERE status IN ('Programada', 'Completada', 'Cancelada') AND appointment_id IN (SELECT appointment_id FROM appointments)
  QUALIFY row_number() OVER (PARTITION BY appointment_id, changed_at ORDER BY recorded_at DESC, status DESC) = 1),
starts AS (
  SELECT * FROM changes
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY appointment_id ORDER BY changed_at))
SELECT appointment_id, status, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY appointment_id ORDER BY changed_at) AS valid_to
FROM starts
