-- Decision per intake request: add the patient and admit to the requested room or a General room.
WITH r AS (
  SELECT q.*,
         (SELECT count(*) FROM intake_requests z WHERE z.dni = q.dni) AS same,
         EXISTS (SELECT 1 FROM patients p WHERE p.dni = q.dni) AS known,
         EXISTS (SELECT 1 FROM rooms m WHERE m.room_id = q.requested_room_id) AS room_ok
  FROM intake_requests q
), d AS (
  SELECT *, (known OR same > 1 OR first_name IS NULL OR last_name IS NULL OR birth_date IS NULL
             OR length(first_name) > 50 OR length(last_name) > 50
             OR (gender IS NOT NULL AND gender NOT IN ('M', 'F', 'O')) OR dni IS NULL) AS bad
  FROM r
)
SELECT request_id, NOT bad AS patient_added,
       CASE WHEN NOT bad THEN CASE WHEN room_ok THEN requested_room_id
                                   ELSE (SELECT min(room_id) FROM rooms WHERE room_type = 'General') END END AS room_id,
       CASE WHEN NOT bad THEN CASE WHEN room_ok THEN 'Observación Preferencial'
                                   ELSE 'Observación Estándar (Fallback)' END END AS diagnosis,
       (NOT bad AND NOT room_ok) AS used_fallback
FROM d
