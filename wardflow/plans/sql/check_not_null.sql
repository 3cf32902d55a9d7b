-- Every NULL in a required column of the six tables.
SELECT 'departments' AS table_name, CAST(department_id AS BIGINT) AS row_key, 'department_id' AS column_name FROM departments WHERE department_id IS NULL
UNION
SELECT 'departments' AS table_name, CAST(department_id AS BIGINT) AS row_key, 'name' AS column_name FROM departments WHERE name IS NULL
UNION
SELECT 'rooms' AS table_name, CAST(room_id AS BIGINT) AS row_key, 'room_id' AS column_name FROM rooms WHERE room_id IS NULL
UNION
SELECT 'rooms' AS table_name, CAST(room_id AS BIGINT) AS row_key, 'room_number' AS column_name FROM rooms WHERE room_number IS NULL
UNION
SELECT 'rooms' AS table_name, CAST(room_id AS BIGINT) AS row_key, 'room_type' AS column_name FROM rooms WHERE room_type IS NULL
UNION
SELECT 'rooms' AS table_name, CAST(room_id AS BIGINT) AS row_key, 'daily_rate' AS column_name FROM rooms WHERE daily_rate IS NULL
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'patient_id' AS column_name FROM patients WHERE patient_id IS NULL
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'dni' AS column_name FROM patients WHERE dni IS NULL
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'first_name' AS column_name FROM patients WHERE first_name IS NULL
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'last_name' AS column_name FROM patients WHERE last_name IS NULL
UNION
SELECT 'patients' AS table_name, CAST(patient_id AS BIGINT) AS row_key, 'birth_date' AS column_name FROM patients WHERE birth_date IS NULL
UNION
SELECT 'doctors' AS table_name, CAST(doctor_id AS BIGINT) AS row_key, 'doctor_id' AS column_name FROM doctors WHERE doctor_id IS NULL
UNION
SELECT 'doctors' AS table_name, CAST(doctor_id AS BIGINT) AS row_key, 'first_name' AS column_name FROM doctors WHERE first_name IS NULL
UNION
SELECT 'doctors' AS table_name, CAST(doctor_id AS BIGINT) AS row_key, 'last_name' AS column_name FROM doctors WHERE last_name IS NULL
UNION
SELECT 'doctors' AS table_name, CAST(doctor_id AS BIGINT) AS row_key, 'license_number' AS column_name FROM doctors WHERE license_number IS NULL
UNION
SELECT 'doctors' AS table_name, CAST(doctor_id AS BIGINT) AS row_key, 'department_id' AS column_name FROM doctors WHERE department_id IS NULL
UNION
SELECT 'appointments' AS table_name, CAST(appointment_id AS BIGINT) AS row_key, 'appointment_id' AS column_name FROM appointments WHERE appointment_id IS NULL
UNION
SELECT 'appointments' AS table_name, CAST(appointment_id AS BIGINT) AS row_key, 'date_time' AS column_name FROM appointments WHERE date_time IS NULL
UNION
SELECT 'appointments' AS table_name, CAST(appointment_id AS BIGINT) AS row_key, 'patient_id' AS column_name FROM appointments WHERE patient_id IS NULL
UNION
SELECT 'appointments' AS table_name, CAST(appointment_id AS BIGINT) AS row_key, 'doctor_id' AS column_name FROM appointments WHERE doctor_id IS NULL
UNION
SELECT 'admissions' AS table_name, CAST(admission_id AS BIGINT) AS row_key, 'admission_id' AS column_name FROM admissions WHERE admission_id IS NULL
UNION
SELECT 'admissions' AS table_name, CAST(admission_id AS BIGINT) AS row_key, 'diagnosis' AS column_name FROM admissions WHERE diagnosis IS NULL
UNION
SELECT 'admissions' AS table_name, CAST(admission_id AS BIGINT) AS row_key, 'patient_id' AS column_name FROM admissions WHERE patient_id IS NULL
UNION
SELECT 'admissions' AS table_name, CAST(admission_id AS BIGINT) AS row_key, 'room_id' AS column_name FROM admissions WHERE room_id IS NULL
UNION
SELECT 'admissions' AS table_name, CAST(admission_id AS BIGINT) AS row_key, 'doctor_id' AS column_name FROM admissions WHERE doctor_id IS NULL
