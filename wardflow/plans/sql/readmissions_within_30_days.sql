-- Admissions starting 0 to 30 days after the same patient's previous discharge.
WITH a AS (
  SELECT admission_id, patient_id, admission_date, discharge_date,
         lag(admission_id) OVER w AS prev_id, lag(discharge_date) OVER w AS prev_dis
  FROM (SELECT DISTINCT * FROM admissions) WHERE admission_date IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, admission_id)
)
SELECT admission_id, patient_id, prev_id AS previous_admission_id,
       CAST(trunc((epoch_us(admission_date) - epoch_us(prev_dis)) / 3600000000.0) AS BIGINT) AS gap_hours
FROM a
WHERE prev_dis IS NOT NULL AND epoch_us(admission_date) - epoch_us(prev_dis) BETWEEN 0 AND 30 * 86400000000
