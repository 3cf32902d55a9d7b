-- Each patient's appointments numbered from newest to oldest.
SELECT a.appointment_id, a.patient_id, p.first_name, p.last_name, a.date_time, a.status,
       CAST(row_number() OVER (PARTITION BY a.patient_id ORDER BY a.date_time DESC, a.appointment_id) AS INTEGER) AS visit_number
FROM (SELECT DISTINCT * FROM appointments) a
JOIN patients p ON a.patient_id = p.patient_id
