-- The 20 patients with the most distinct appointments.
SELECT p.patient_id, p.first_name, p.last_name, CAST(count(*) AS BIGINT) AS visits
FROM (SELECT DISTINCT * FROM appointments) a JOIN patients p ON a.patient_id = p.patient_id
GROUP BY p.patient_id, p.first_name, p.last_name
ORDER BY visits DESC, p.patient_id
LIMIT 20
