-- Appointments without the cancelled ones of doctors in Edificio D.
SELECT * FROM (SELECT DISTINCT * FROM appointments) a
WHERE NOT (a.status = 'Cancelada' AND a.doctor_id IN (
  SELECT d.doctor_id FROM doctors d JOIN departments p ON d.department_id = p.department_id WHERE p.location = 'Edificio D'
) AND a.status IS NOT NULL)
