-- Each distinct admissions row breaking a rule, with the sorted rule names.
SELECT admission_id, rules FROM (
  SELECT r.admission_id, list_sort(list_filter([CASE WHEN r.admission_id IS NULL THEN 'nn_admission_id' END, CASE WHEN r.diagnosis IS NULL THEN 'nn_diagnosis' END, CASE WHEN r.patient_id IS NULL THEN 'nn_patient_id' END, CASE WHEN r.room_id IS NULL THEN 'nn_room_id' END, CASE WHEN r.doctor_id IS NULL THEN 'nn_doctor_id' END, CASE WHEN coalesce(r.discharge_date < r.admission_date, false) THEN 'chk_dates' END, CASE WHEN r.admission_id IN (SELECT admission_id FROM (SELECT DISTINCT * FROM admissions) WHERE admission_id IS NOT NULL GROUP BY admission_id HAVING count(*) > 1) THEN 'admissions_pkey' END, CASE WHEN r.patient_id IS NOT NULL AND r.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'fk_adm_patient' END, CASE WHEN r.room_id IS NOT NULL AND r.room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL) THEN 'fk_adm_room' END, CASE WHEN r.doctor_id IS NOT NULL AND r.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL) THEN 'fk_adm_doctor' END], lambda x: x IS NOT NULL)) AS rules FROM (SELECT DISTINCT * FROM admissions) r
) WHERE len(rules) > 0
