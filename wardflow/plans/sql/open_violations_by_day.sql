WITH a AS (SELECT DISTINCT *, recorded_at::DATE AS day FROM appointments),
u AS (SELECT DISTINCT *, recorded_at::DATE AS day FROM appointment_updates),
r AS (SELECT DISTINCT *, recorded_at::DATE AS day FROM attendance_records),
arrived AS (SELECT appointment_id, min(day) AS first_day FROM a GROUP BY appointment_id),
broken AS (
  SELECT 'chk_app_status' AS rule_name, day, NULL::DATE AS until FROM a WHERE status NOT IN ('Programada', 'Completada', 'Cancelada')
  UNION ALL SELECT 'fk_app_patient', day, NULL FROM a WHERE patient_id NOT IN (SELECT patient_id FROM patients)
  UNION ALL SELECT 'fk_app_doctor', day, NULL FROM a WHERE doctor_id NOT IN (SELECT doctor_id FROM doctors)
  UNION ALL SELECT 'fk_upd_appointment', day, first_day FROM u LEFT JOIN arrived USING (appointment_id) WHERE coalesce(first_day > day, true)
  UNION ALL SELECT 'fk_att_appointment', day, first_day FROM r LEFT JOIN arrived USING (appointment_id) WHERE coalesce(first_day > day, true)),
days AS (SELECT day FROM a UNION SELECT day FROM u UNION SELECT day FROM r),
rules(table_name, rule_name) AS (VALUES ('appointments', 'chk_app_status'), ('appointments', 'fk_app_patient'), ('appointments', 'fk_app_doctor'),
  ('appointment_updates', 'fk_upd_appointment'), ('attendance_records', 'fk_att_appointment'))
SELECT d.day, table_name, rule_name,
  count(b.day) FILTER (b.day <= d.day AND coalesce(b.until > d.day, true)) AS violations,
  count(b.day) FILTER (b.day = d.day) AS added, count(b.day) FILTER (b.until = d.day) AS resolved
FROM days d CROSS JOIN rules LEFT JOIN broken b USING (rule_name)
GROUP BY ALL
