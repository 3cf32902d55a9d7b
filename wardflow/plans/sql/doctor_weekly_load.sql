-- Completed appointments per known doctor and ISO week against the doctor's mean week.
WITH w AS (
  SELECT doctor_id, CAST(date_trunc('week', date_time) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS completed
  FROM (SELECT DISTINCT * FROM appointments)
  WHERE status = 'Completada' AND doctor_id IN (SELECT doctor_id FROM doctors)
  GROUP BY 1, 2
)
SELECT doctor_id, week_start, completed, avg(completed) OVER (PARTITION BY doctor_id) AS mean_completed,
       round(completed * 100.0 / avg(completed) OVER (PARTITION BY doctor_id) - 100, 2) AS above_mean_pct
FROM w
