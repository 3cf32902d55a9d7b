-- Per table: whether an all-or-nothing load wrote it, and its violating rows.
WITH dec_departments AS (SELECT r.*, list_sort(list_filter([CASE WHEN r.department_id IS NULL THEN 'nn_department_id' END, CASE WHEN r.name IS NULL THEN 'nn_name' END, CASE WHEN length(r.name) > 100 THEN 'len_name' END, CASE WHEN length(r.location) > 50 THEN 'len_location' END, CASE WHEN r.department_id IN (SELECT department_id FROM (SELECT DISTINCT * FROM departments) WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1) THEN 'departments_pkey' END, CASE WHEN r.name IN (SELECT name FROM (SELECT DISTINCT * FROM departments) WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1) THEN 'departments_name_key' END], lambda x: x IS NOT NULL)) AS reasons FROM (SELECT DISTINCT * FROM departments) r),
acc_departments AS (SELECT * EXCLUDE (reasons) FROM dec_departments WHERE len(reasons) = 0),
dec_rooms AS (SELECT r.*, list_sort(list_filter([CASE WHEN r.room_id IS NULL THEN 'nn_room_id' END, CASE WHEN r.room_number IS NULL THEN 'nn_room_number' END, CASE WHEN r.room_type IS NULL THEN 'nn_room_type' END, CASE WHEN r.daily_rate IS NULL THEN 'nn_daily_rate' END, CASE WHEN length(r.room_number) > 10 THEN 'len_room_number' END, CASE WHEN length(r.room_type) > 20 THEN 'len_room_type' END, CASE WHEN coalesce(r.room_type NOT IN ('General','UCI','Privada'), false) THEN 'chk_room_type' END, CASE WHEN coalesce(r.daily_rate < 0, false) THEN 'chk_room_price' END, CASE WHEN r.room_id IN (SELECT room_id FROM (SELECT DISTINCT * FROM rooms) WHERE room_id IS NOT NULL GROUP BY room_id HAVING count(*) > 1) THEN 'rooms_pkey' END, CASE WHEN r.room_number IN (SELECT room_number FROM (SELECT DISTINCT * FROM rooms) WHERE room_number IS NOT NULL GROUP BY room_number HAVING count(*) > 1) THEN 'rooms_room_number_key' END], lambda x: x IS NOT NULL)) AS reasons FROM (SELECT DISTINCT * FROM rooms) r),
acc_rooms AS (SELECT * EXCLUDE (reasons) FROM dec_rooms WHERE len(reasons) = 0),
dec_patients AS (SELECT r.*, list_sort(list_filter([CASE WHEN r.patient_id IS NULL THEN 'nn_patient_id' END, CASE WHEN r.dni IS NULL THEN 'nn_dni' END, CASE WHEN r.first_name IS NULL THEN 'nn_first_name' END, CASE WHEN r.last_name IS NULL THEN 'nn_last_name' END, CASE WHEN r.birth_date IS NULL THEN 'nn_birth_date' END, CASE WHEN length(r.dni) > 20 THEN 'len_dni' END, CASE WHEN length(r.first_name) > 50 THEN 'len_first_name' END, CASE WHEN length(r.last_name) > 50 THEN 'len_last_name' END, CASE WHEN length(r.gender) > 1 THEN 'len_gender' END, CASE WHEN length(r.email) > 100 THEN 'len_email' END, CASE WHEN coalesce(r.gender NOT IN ('M','F','O'), false) THEN 'chk_patient_gender' END, CASE WHEN r.patient_id IN (SELECT patient_id FROM (SELECT DISTINCT * FROM patients) WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1) THEN 'patients_pkey' END, CASE WHEN r.dni IN (SELECT dni FROM (SELECT DISTINCT * FROM patients) WHERE dni IS NOT NULL GROUP BY dni HAVING count(*) > 1) THEN 'patients_dni_key' END], lambda x: x IS NOT NULL)) AS reasons FROM (SELECT DISTINCT * FROM patients) r),
acc_patients AS (SELECT * EXCLUDE (reasons) FROM dec_patients WHERE len(reasons) = 0),
dec_doctors AS (SELECT r.*, list_sort(list_filter([CASE WHEN r.doctor_id IS NULL THEN 'nn_doctor_id' END, CASE WHEN r.first_name IS NULL THEN 'nn_first_name' END, CASE WHEN r.last_name IS NULL THEN 'nn_last_name' END, CASE WHEN r.license_number IS NULL THEN 'nn_license_number' END, CASE WHEN r.department_id IS NULL THEN 'nn_department_id' END, CASE WHEN length(r.first_name) > 50 THEN 'len_first_name' END, CASE WHEN length(r.last_name) > 50 THEN 'len_last_name' END, CASE WHEN length(r.license_number) > 20 THEN 'len_license_number' END, CASE WHEN r.doctor_id IN (SELECT doctor_id FROM (SELECT DISTINCT * FROM doctors) WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1) THEN 'doctors_pkey' END, CASE WHEN r.license_number IN (SELECT license_number FROM (SELECT DISTINCT * FROM doctors) WHERE license_number IS NOT NULL GROUP BY license_number HAVING count(*) > 1) THEN 'doctors_license_number_key' END, CASE WHEN r.department_id IS NOT NULL AND r.department_id NOT IN (SELECT department_id FROM acc_departments WHERE department_id IS NOT NULL) THEN 'fk_doctor_dept' END], lambda x: x IS NOT NULL)) AS reasons FROM (SELECT DISTINCT * FROM doctors) r),
acc_doctors AS (SELECT * EXCLUDE (reasons) FROM dec_doctors WHERE len(reasons) = 0),
dec_appointments AS (SELECT r.*, list_sort(list_filter([CASE WHEN r.appointment_id IS NULL THEN 'nn_appointment_id' END, CASE WHEN r.date_time IS NULL THEN 'nn_date_time' END, CASE WHEN r.patient_id IS NULL THEN 'nn_patient_id' END, CASE WHEN r.doctor_id IS NULL THEN 'nn_doctor_id' END, CASE WHEN length(r.status) > 20 THEN 'len_status' END, CASE WHEN coalesce(r.status NOT IN ('Programada','Completada','Cancelada'), false) THEN 'chk_app_status' END, CASE WHEN r.appointment_id IN (SELECT appointment_id FROM (SELECT DISTINCT * FROM appointments) WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1) THEN 'appointments_pkey' END, CASE WHEN r.patient_id IS NOT NULL AND r.patient_id NOT IN (SELECT patient_id FROM acc_patients WHERE patient_id IS NOT NULL) THEN 'fk_app_patient' END, CASE WHEN r.doctor_id IS NOT NULL AND r.doctor_id NOT IN (SELECT doctor_id FROM acc_doctors WHERE doctor_id IS NOT NULL) THEN 'fk_app_doctor' END], lambda x: x IS NOT NULL)) AS reasons FROM (SELECT DISTINCT * FROM appointments) r),
acc_appointments AS (SELECT * EXCLUDE (reasons) FROM dec_appointments WHERE len(reasons) = 0),
dec_admissions AS (SELECT r.*, list_sort(list_filter([CASE WHEN r.admission_id IS NULL THEN 'nn_admission_id' END, CASE WHEN r.diagnosis IS NULL THEN 'nn_diagnosis' END, CASE WHEN r.patient_id IS NULL THEN 'nn_patient_id' END, CASE WHEN r.room_id IS NULL THEN 'nn_room_id' END, CASE WHEN r.doctor_id IS NULL THEN 'nn_doctor_id' END, CASE WHEN coalesce(r.discharge_date < r.admission_date, false) THEN 'chk_dates' END, CASE WHEN r.admission_id IN (SELECT admission_id FROM (SELECT DISTINCT * FROM admissions) WHERE admission_id IS NOT NULL GROUP BY admission_id HAVING count(*) > 1) THEN 'admissions_pkey' END, CASE WHEN r.patient_id IS NOT NULL AND r.patient_id NOT IN (SELECT patient_id FROM acc_patients WHERE patient_id IS NOT NULL) THEN 'fk_adm_patient' END, CASE WHEN r.room_id IS NOT NULL AND r.room_id NOT IN (SELECT room_id FROM acc_rooms WHERE room_id IS NOT NULL) THEN 'fk_adm_room' END, CASE WHEN r.doctor_id IS NOT NULL AND r.doctor_id NOT IN (SELECT doctor_id FROM acc_doctors WHERE doctor_id IS NOT NULL) THEN 'fk_adm_doctor' END], lambda x: x IS NOT NULL)) AS reasons FROM (SELECT DISTINCT * FROM admissions) r),
acc_admissions AS (SELECT * EXCLUDE (reasons) FROM dec_admissions WHERE len(reasons) = 0),
v AS (
SELECT 'departments' AS table_name, CAST((SELECT count(*) FROM dec_departments WHERE len(reasons) > 0) AS BIGINT) AS violations
UNION ALL
SELECT 'rooms' AS table_name, CAST((SELECT count(*) FROM dec_rooms WHERE len(reasons) > 0) AS BIGINT) AS violations
UNION ALL
SELECT 'patients' AS table_name, CAST((SELECT count(*) FROM dec_patients WHERE len(reasons) > 0) AS BIGINT) AS violations
UNION ALL
SELECT 'doctors' AS table_name, CAST((SELECT count(*) FROM dec_doctors WHERE len(reasons) > 0) AS BIGINT) AS violations
UNION ALL
SELECT 'appointments' AS table_name, CAST((SELECT count(*) FROM dec_appointments WHERE len(reasons) > 0) AS BIGINT) AS violations
UNION ALL
SELECT 'admissions' AS table_name, CAST((SELECT count(*) FROM dec_admissions WHERE len(reasons) > 0) AS BIGINT) AS violations
)
SELECT table_name, CASE WHEN (SELECT sum(violations) FROM v) > 0 THEN 'rolled_back' ELSE 'written' END AS status, violations FROM v
