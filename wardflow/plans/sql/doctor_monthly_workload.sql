-- Appointments per known doctor and month, split by status.
SELECT a.doctor_id, CAST(date_trunc('month', a.date_time) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status = 'Programada') AS BIGINT) AS scheduled,
       CAST(count(*) FILTER (WHERE status = 'Completada') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status = 'Cancelada') AS BIGINT) AS cancelled
FROM (SELECT DISTINCT * FROM appointments) a
WHERE a.doctor_id IN (SELECT doctor_id FROM doctors)
GROUP BY 1, 2
