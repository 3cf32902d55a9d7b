-- Name pairs present among doctors and among patients.
SELECT first_name, last_name FROM doctors WHERE first_name IS NOT NULL AND last_name IS NOT NULL
INTERSECT
SELECT first_name, last_name FROM patients WHERE first_name IS NOT NULL AND last_name IS NOT NULL
