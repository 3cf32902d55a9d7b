-- Every distinct appointment row with its acceptance decision and reasons.
SELECT appointment_id, date_time, status, patient_id, doctor_id, recorded_at, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT r.*, list_filter(list_sort(list_filter([CASE WHEN r.appointment_id IS NULL THEN 'nn_appointment_id' END, CASE WHEN r.date_time IS NULL THEN 'nn_date_time' END, CASE WHEN r.patient_id IS NULL THEN 'nn_patient_id' END, CASE WHEN r.doctor_id IS NULL THEN 'nn_doctor_id' END, CASE WHEN length(r.status) > 20 THEN 'len_status' END, CASE WHEN coalesce(r.status NOT IN ('Programada','Completada','Cancelada'), false) THEN 'chk_app_status' END, CASE WHEN r.appointment_id IN (SELECT appointment_id FROM (SELECT DISTINCT * FROM appointments) WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1) THEN 'appointments_pkey' END, CASE WHEN r.patient_id IS NOT NULL AND r.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'fk_app_patient' END, CASE WHEN r.doctor_id IS NOT NULL AND r.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL) THEN 'fk_app_doctor' END], lambda x: x IS NOT NULL)), lambda x: x IN ('nn_date_time', 'chk_app_status', 'fk_app_patient', 'fk_app_doctor', 'appointments_pkey')) AS reasons FROM (SELECT DISTINCT * FROM appointments) r
)
