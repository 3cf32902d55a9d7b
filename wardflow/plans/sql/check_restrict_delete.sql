-- Inactive departments still referenced by doctors.
SELECT d.department_id, CAST(count(*) AS BIGINT) AS doctors
FROM departments d JOIN doctors x ON x.department_id = d.department_id
WHERE d.is_active = false
GROUP BY d.department_id
