-- Distinct names of doctors and patients tagged by kind.
SELECT first_name, last_name, 'Doctor' AS person_kind FROM doctors
UNION
SELECT first_name, last_name, 'Paciente' AS person_kind FROM patients
ORDER BY last_name, first_name
