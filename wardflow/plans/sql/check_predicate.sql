-- Rows failing a CHECK rule; a NULL comparison passes.
SELECT 'chk_patient_gender' AS constraint_name, CAST(patient_id AS BIGINT) AS row_key FROM patients WHERE gender NOT IN ('M','F','O')
UNION
SELECT 'chk_room_type' AS constraint_name, CAST(room_id AS BIGINT) AS row_key FROM rooms WHERE room_type NOT IN ('General','UCI','Privada')
UNION
SELECT 'chk_room_price' AS constraint_name, CAST(room_id AS BIGINT) AS row_key FROM rooms WHERE daily_rate < 0
UNION
SELECT 'chk_app_status' AS constraint_name, CAST(appointment_id AS BIGINT) AS row_key FROM appointments WHERE status NOT IN ('Programada','Completada','Cancelada')
UNION
SELECT 'chk_dates' AS constraint_name, CAST(admission_id AS BIGINT) AS row_key FROM admissions WHERE discharge_date < admission_date
