-- Child rows whose reference matches no parent key.
SELECT 'fk_doctor_dept' AS constraint_name, CAST(doctor_id AS BIGINT) AS child_key, CAST(department_id AS BIGINT) AS missing_value FROM doctors c WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)
UNION
SELECT 'fk_app_patient' AS constraint_name, CAST(appointment_id AS BIGINT) AS child_key, CAST(patient_id AS BIGINT) AS missing_value FROM appointments c WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION
SELECT 'fk_app_doctor' AS constraint_name, CAST(appointment_id AS BIGINT) AS child_key, CAST(doctor_id AS BIGINT) AS missing_value FROM appointments c WHERE doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors p WHERE p.doctor_id = c.doctor_id)
UNION
SELECT 'fk_adm_patient' AS constraint_name, CAST(admission_id AS BIGINT) AS child_key, CAST(patient_id AS BIGINT) AS missing_value FROM admissions c WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION
SELECT 'fk_adm_room' AS constraint_name, CAST(admission_id AS BIGINT) AS child_key, CAST(room_id AS BIGINT) AS missing_value FROM admissions c WHERE room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms p WHERE p.room_id = c.room_id)
UNION
SELECT 'fk_adm_doctor' AS constraint_name, CAST(admission_id AS BIGINT) AS child_key, CAST(doctor_id AS BIGINT) AS missing_value FROM admissions c WHERE doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors p WHERE p.doctor_id = c.doctor_id)
