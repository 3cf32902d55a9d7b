-- Decision per closing request: complete the appointment and admit to the lowest intensive care room.
WITH a AS (SELECT appointment_id, min(patient_id) AS p, min(doctor_id) AS d FROM appointments GROUP BY appointment_id),
x AS (
  SELECT q.request_id, q.diagnosis, a.appointment_id AS found, a.p, a.d,
         (SELECT min(room_id) FROM rooms WHERE room_type = 'UCI') AS room,
         EXISTS (SELECT 1 FROM patients WHERE patient_id = a.p) AS pat_ok,
         EXISTS (SELECT 1 FROM doctors WHERE doctor_id = a.d) AS doc_ok
  FROM closing_requests q LEFT JOIN a ON q.appointment_id = a.appointment_id
), r AS (
  SELECT *, CASE WHEN found IS NULL THEN 'unknown_appointment' WHEN room IS NULL THEN 'no_uci_room'
                 WHEN NOT pat_ok THEN 'fk_adm_patient' WHEN NOT doc_ok THEN 'fk_adm_doctor'
                 WHEN diagnosis IS NULL THEN 'nn_diagnosis' END AS reason
  FROM x
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN p END AS patient_id,
       CASE WHEN reason IS NULL THEN d END AS doctor_id,
       CASE WHEN reason IS NULL THEN room END AS room_id
FROM r
