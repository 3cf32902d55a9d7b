-- New patient ids for intake requests, after the largest stored id, in arrival order.
SELECT request_id, dni,
       CAST((SELECT max(patient_id) FROM patients) + row_number() OVER (ORDER BY received_at, request_id) AS BIGINT) AS patient_id
FROM intake_requests
