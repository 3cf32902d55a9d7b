-- Doctors with more than 1,700 completed appointments.
WITH c AS (
  SELECT doctor_id, count(*) AS completed FROM (SELECT DISTINCT * FROM appointments)
  WHERE status = 'Completada' GROUP BY doctor_id
)
SELECT d.doctor_id, d.first_name, d.last_name, d.license_number, CAST(c.completed AS BIGINT) AS completed
FROM c JOIN doctors d ON c.doctor_id = d.doctor_id
WHERE c.completed > 1700
ORDER BY completed DESC, d.doctor_id
