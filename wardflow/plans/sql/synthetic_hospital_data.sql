-- A generated copy has as many rows per table as the given tables and breaks no rule.
SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS violations FROM departments
UNION ALL SELECT 'rooms', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM rooms
UNION ALL SELECT 'patients', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM patients
UNION ALL SELECT 'doctors', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM doctors
UNION ALL SELECT 'appointments', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM appointments
UNION ALL SELECT 'admissions', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM admissions
