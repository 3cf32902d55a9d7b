-- Rows in, distinct rows out and rows dropped per raw fact table.
SELECT 'appointments' AS table_name, CAST((SELECT count(*) FROM appointments) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM appointments)) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM appointments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments)) AS BIGINT) AS dropped
UNION ALL
SELECT 'admissions' AS table_name, CAST((SELECT count(*) FROM admissions) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM admissions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS dropped
UNION ALL
SELECT 'appointment_updates' AS table_name, CAST((SELECT count(*) FROM appointment_updates) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM appointment_updates)) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM appointment_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM appointment_updates)) AS BIGINT) AS dropped
