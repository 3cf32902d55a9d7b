-- Strings longer than their declared length in characters.
SELECT 'departments' AS table_name, CAST(department_id AS BIGINT) AS row_key, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length FROM departments WHERE length(name) > 100
UNION
SELECT 'departments' AS table_name, CAST(department_id AS BIGINT) AS row_key, 'location' AS column_name, CAST(length(location) AS INTEGER) AS length FROM departments WHERE length(location) > 50
UNION
SELECT 'rooms' AS table_name, CAST(room_id AS BIGINT) AS row_key, 'room_number' AS column_name, CAST(length(room_number) AS INTEGER) AS length FROM rooms WHERE length(room_number) > 10
UNION
SELECT 'rooms' AS table_name, CAST(room_id AS BIGINT) AS row_key, 'room_type' AS column_name, CAST(length(room_type) AS INTEGER) AS length FROM rooms WHERE length(room_type) > 20
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'dni' AS column_name, CAST(length(dni) AS INTEGER) AS length FROM patients WHERE length(dni) > 20
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM patients WHERE length(first_name) > 50
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'last_name' AS column_name, CAST(length(last_name) AS INTEGER) AS length FROM patients WHERE length(last_name) > 50
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'gender' AS column_name, CAST(length(gender) AS INTEGER) AS length FROM patients WHERE length(gender) > 1
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length FROM patients WHERE length(email) > 100
UNION
SELECT 'doctors' AS table_name, CAST(doctor_id AS BIGINT) AS row_key, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM doctors WHERE length(first_name) > 50
UNION
SELECT 'doctors' AS table_name, CAST(doctor_id AS BIGINT) AS row_key, 'last_name' AS column_name, CAST(length(last_name) AS INTEGER) AS length FROM doctors WHERE length(last_name) > 50
UNION
SELECT 'doctors' AS table_name, CAST(doctor_id AS BIGINT) AS row_key, 'license_number' AS column_name, CAST(length(license_number) AS INTEGER) AS length FROM doctors WHERE length(license_number) > 20
UNION
SELECT 'appointments' AS table_name, CAST(appointment_id AS BIGINT) AS row_key, 'status' AS column_name, CAST(length(status) AS INTEGER) AS length FROM appointments WHERE length(status) > 20
