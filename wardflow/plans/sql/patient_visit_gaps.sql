-- Days between consecutive appointments per known patient with at least two appointments.
WITH a AS (
  SELECT patient_id,
         (epoch_us(date_time) - epoch_us(lag(date_time) OVER (PARTITION BY patient_id ORDER BY date_time, appointment_id))) / 86400000000.0 AS gap
  FROM (SELECT DISTINCT * FROM appointments)
  WHERE patient_id IN (SELECT patient_id FROM patients)
)
SELECT patient_id, CAST(count(*) AS BIGINT) AS visits, avg(gap) AS mean_gap_days, min(gap) AS min_gap_days, max(gap) AS max_gap_days
FROM a GROUP BY patient_id HAVING count(*) >= 2
