-- First appointments of intake requests with the default status filled in.
SELECT request_id, appointment_time AS date_time, doctor_id, 'Programada' AS status FROM intake_requests
