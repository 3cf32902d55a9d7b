-- Decision per intake request: a new patient with a first appointment, or neither.
WITH r AS (
  SELECT q.*,
         (SELECT count(*) FROM intake_requests z WHERE z.dni = q.dni) AS same,
         EXISTS (SELECT 1 FROM patients p WHERE p.dni = q.dni) AS known,
         EXISTS (SELECT 1 FROM doctors d WHERE d.doctor_id = q.doctor_id) AS doc_ok
  FROM intake_requests q
), d AS (
  SELECT *, (known OR same > 1 OR first_name IS NULL OR last_name IS NULL OR birth_date IS NULL
             OR length(first_name) > 50 OR length(last_name) > 50
             OR (gender IS NOT NULL AND gender NOT IN ('M', 'F', 'O')) OR dni IS NULL) AS bad
  FROM r
)
SELECT request_id, (NOT bad AND doc_ok) AS accepted,
       CASE WHEN bad THEN 'other' WHEN NOT doc_ok THEN 'foreign_key' END AS reason
FROM d
