-- Key values held by more than one distinct row.
SELECT 'departments' AS table_name, 'department_id' AS column_name, CAST(department_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM departments) WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1
UNION ALL
SELECT 'departments' AS table_name, 'name' AS column_name, CAST(name AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM departments) WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'rooms' AS table_name, 'room_id' AS column_name, CAST(room_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM rooms) WHERE room_id IS NOT NULL GROUP BY room_id HAVING count(*) > 1
UNION ALL
SELECT 'rooms' AS table_name, 'room_number' AS column_name, CAST(room_number AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM rooms) WHERE room_number IS NOT NULL GROUP BY room_number HAVING count(*) > 1
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM patients) WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'patients' AS table_name, 'dni' AS column_name, CAST(dni AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM patients) WHERE dni IS NOT NULL GROUP BY dni HAVING count(*) > 1
UNION ALL
SELECT 'doctors' AS table_name, 'doctor_id' AS column_name, CAST(doctor_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM doctors) WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1
UNION ALL
SELECT 'doctors' AS table_name, 'license_number' AS column_name, CAST(license_number AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM doctors) WHERE license_number IS NOT NULL GROUP BY license_number HAVING count(*) > 1
UNION ALL
SELECT 'appointments' AS table_name, 'appointment_id' AS column_name, CAST(appointment_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM appointments) WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1
UNION ALL
SELECT 'admissions' AS table_name, 'admission_id' AS column_name, CAST(admission_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM admissions) WHERE admission_id IS NOT NULL GROUP BY admission_id HAVING count(*) > 1
