-- Decision per admission order resolved by room number and national ID.
WITH rm AS (SELECT room_number, min(room_id) AS room_id, arg_min(daily_rate, room_id) AS daily_rate FROM rooms GROUP BY room_number),
pd AS (SELECT dni, count(*) AS n, min(patient_id) AS pid FROM patients GROUP BY dni),
x AS (
  SELECT o.order_id, rm.room_id, rm.daily_rate, pd.n, pd.pid,
         EXISTS (SELECT 1 FROM doctors d WHERE d.doctor_id = o.doctor_id) AS doc_ok
  FROM admission_orders o LEFT JOIN rm ON o.room_number = rm.room_number LEFT JOIN pd ON o.dni = pd.dni
), r AS (
  SELECT *, CASE WHEN room_id IS NULL THEN 'unknown_room' WHEN n IS NULL THEN 'unknown_patient'
                 WHEN n > 1 THEN 'ambiguous_patient' WHEN NOT doc_ok THEN 'unknown_doctor' END AS reason
  FROM x
)
SELECT order_id, reason IS NULL AS accepted, reason, room_id, daily_rate, CASE WHEN n = 1 THEN pid END AS patient_id
FROM r
