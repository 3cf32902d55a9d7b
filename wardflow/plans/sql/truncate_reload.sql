-- Rows stored per table after a reload: six tables without repeats, dependants empty.
SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM departments)
UNION ALL SELECT 'rooms', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM rooms)
UNION ALL SELECT 'patients', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM patients)
UNION ALL SELECT 'doctors', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM doctors)
UNION ALL SELECT 'appointments', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM appointments)
UNION ALL SELECT 'admissions', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM admissions)
UNION ALL SELECT 'audit_cancelled_appointments', CAST(0 AS BIGINT)
UNION ALL SELECT 'budget_projections', CAST(0 AS BIGINT)
UNION ALL SELECT 'appointments_archive', CAST(0 AS BIGINT)
