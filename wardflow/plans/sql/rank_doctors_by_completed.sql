-- Doctors ranked within their department by completed appointments.
WITH c AS (
  SELECT doctor_id, count(*) AS n FROM (SELECT DISTINCT * FROM appointments)
  WHERE status = 'Completada' GROUP BY doctor_id
), d AS (
  SELECT d.doctor_id, d.department_id, CAST(coalesce(c.n, 0) AS BIGINT) AS completed
  FROM doctors d LEFT JOIN c ON d.doctor_id = c.doctor_id
)
SELECT doctor_id, department_id, completed,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY completed DESC) AS INTEGER) AS rank
FROM d
