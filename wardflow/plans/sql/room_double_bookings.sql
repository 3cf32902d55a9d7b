-- Pairs of admissions in the same room whose [admission, discharge) periods overlap.
WITH s AS (
  SELECT DISTINCT admission_id, room_id, admission_date AS s, coalesce(discharge_date, TIMESTAMP '9999-12-31 23:59:59') AS e
  FROM (SELECT DISTINCT * FROM admissions)
  WHERE admission_date IS NOT NULL AND coalesce(discharge_date, TIMESTAMP '9999-12-31 23:59:59') > admission_date
)
SELECT a.admission_id AS first_admission_id, b.admission_id AS second_admission_id, a.room_id,
       greatest(a.s, b.s) AS overlap_start
FROM s a JOIN s b ON a.room_id = b.room_id AND a.admission_id < b.admission_id
WHERE a.s < b.e AND b.s < a.e
