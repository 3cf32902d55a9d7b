-- Active departments after department 10 is flagged inactive.
SELECT department_id, name, location, CASE WHEN department_id = 10 THEN false ELSE is_active END AS is_active
FROM departments
WHERE (CASE WHEN department_id = 10 THEN false ELSE is_active END) = true
